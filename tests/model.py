"""Plain-Python models of the staging store, used as brute-force references in tests.

Requests are applied one at a time, in ``seq`` order, to a dictionary of hashes, following
the rules of the quiz service's data routes.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)
ANSWER_INTS = ["question_id", "nro_tentativa"]
ANSWER_TEXTS = ["alternativa_escolhida", "datahora", "usuario"]
QUESTION_TEXTS = ["question_text", "alternativa_a", "alternativa_b", "alternativa_c",
                  "alternativa_d", "alternativa_correta", "dificuldade", "assunto"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def store_of(staged: list[dict]) -> dict:
    """key -> fields of the records that exist (non-empty hashes)."""
    return {r["key"]: dict(r["fields"]) for r in staged if r["fields"]}


def json_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and INT64[0] <= v <= INT64[1] else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None
    return None


def json_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def validate(obj, ints, texts):
    """Validated fields of one submitted object, or None when it is invalid."""
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in ints:
        n = json_int(obj.get(f))
        if n is None:
            return None
        out[f] = n
    for f in texts:
        t = json_text(obj.get(f))
        if t is None:
            return None
        out[f] = t
    return out


def parse_body(body):
    try:
        return json.loads(body) if body is not None else None
    except ValueError:
        return None


def submissions(requests, single, bulk, ints, texts):
    """(seq, position, validated-or-None) per submission, invalid bodies with position None."""
    out = []
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["method"] != "POST" or r["route"] not in (single, bulk):
            continue
        body = parse_body(r["body"])
        if r["route"] == single:
            items = [body] if isinstance(body, dict) else None
        else:
            ok = isinstance(body, list) and all(isinstance(x, dict) for x in body)
            items = body if ok else None
        if items is None:
            out.append((r["seq"], None, None))
            continue
        for pos, item in enumerate(items):
            out.append((r["seq"], pos, validate(item, ints, texts)))
    return out


def submit(requests, staged, kind):
    """Outcomes (seq, position, key, status) of answer or question submissions."""
    if kind == "answer":
        subs = submissions(requests, "/answer", "/answers", ANSWER_INTS, ANSWER_TEXTS)
        marker = "alternativa_escolhida"

        def key_of(v):
            return f"answer:{v['usuario']}:{v['question_id']}:{v['nro_tentativa']}"
    else:
        subs = submissions(requests, "/question", "/questions", ["question_id"], QUESTION_TEXTS)
        marker = "question_text"

        def key_of(v):
            return f"question:{v['question_id']}"
    taken = {r["key"] for r in staged if r["fields"] and marker in dict(r["fields"])}
    out = []
    for seq, pos, v in subs:
        if v is None:
            out.append((seq, pos, None, "invalid"))
            continue
        k = key_of(v)
        out.append((seq, pos, k, "already_exists" if k in taken else "created"))
        taken.add(k)
    return out


def item_requests(requests, method, route, prefix):
    rows = [r for r in requests if r["method"] == method and r["route"] == route]
    for r in sorted(rows, key=lambda r: r["seq"]):
        key = prefix + r["path_key"] if r["path_key"] is not None else None
        yield r, key


def delete(requests, staged, route, prefix):
    store = store_of(staged)
    out = []
    for r, key in item_requests(requests, "DELETE", route, prefix):
        if key in store:
            del store[key]
            out.append((r["seq"], key, "deleted"))
        else:
            out.append((r["seq"], key, "not_found"))
    return out


def update(requests, staged, route, prefix, ints, texts, target):
    store = store_of(staged)
    out = []
    for r, key in item_requests(requests, "PUT", route, prefix):
        v = validate(parse_body(r["body"]), ints, texts)
        if v is None:
            out.append((r["seq"], key, "invalid", None))
        elif key not in store:
            out.append((r["seq"], key, "not_found", None))
        else:
            store[key][target] = v[target]
            out.append((r["seq"], key, "updated", v[target]))
    return out


def lookup(requests, staged, route, prefix):
    store = store_of(staged)
    out = []
    for r, key in item_requests(requests, "GET", route, prefix):
        found = key in store
        out.append((r["seq"], key, "found" if found else "not_found"))
    return out


def clear(requests, staged, route, prefix):
    store = store_of(staged)
    out = []
    rows = [r for r in requests if r["method"] == "DELETE" and r["route"] == route]
    for r in sorted(rows, key=lambda r: r["seq"]):
        doomed = [k for k in store if k.startswith(prefix)]
        for k in doomed:
            del store[k]
        out.append((r["seq"], len(doomed)))
    return out


def parse_staged_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    n = int(text.strip())
    return n if INT32[0] <= n <= INT32[1] else None


def parse_staged_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}| [0-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\r\f\v]+([0-9]{1,2}):([0-9]{1,2})",
                     text)
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def classify(staged):
    """(key, kind, status, reason) of every answer and question record."""
    out = []
    for r in staged:
        key, fields = r["key"], dict(r["fields"] or {})
        if key.startswith("answer:"):
            kind, needed = "answer", ["question_id", "alternativa_escolhida", "datahora",
                                      "usuario", "nro_tentativa"]
        elif key.startswith("question:"):
            kind, needed = "question", QUESTION_TEXTS
        else:
            continue
        if not fields:
            out.append((key, kind, "skipped", None))
            continue
        reason = None
        if any(fields.get(f) is None for f in needed):
            reason = "missing_field"
        elif kind == "answer" and (parse_staged_int(fields["question_id"]) is None
                                   or parse_staged_int(fields["nro_tentativa"]) is None):
            reason = "bad_integer"
        elif kind == "question" and parse_staged_int(
                key.split(":")[1] if len(key.split(":")) > 1 else "") is None:
            reason = "bad_integer"
        elif kind == "answer" and parse_staged_time(fields["datahora"]) is None:
            reason = "bad_datetime"
        out.append((key, kind, "rejected" if reason else "loaded", reason))
    return out


def replay(requests, staged):
    """Apply every request in order; returns (outcomes, final store as key -> fields)."""
    store = {r["key"]: dict(r["fields"] or {}) for r in staged}
    target = {"answer:": "alternativa_escolhida", "question:": "question_text"}
    item_routes = {"/answer/{question_key}": "answer:", "/question/{question_key}": "question:"}
    out = []

    def exists(k):
        return bool(store.get(k))

    for r in sorted(requests, key=lambda r: r["seq"]):
        m, route, seq = r["method"], r["route"], r["seq"]
        if m == "POST" and route in ("/answer", "/answers", "/question", "/questions"):
            kind = "answer" if route.startswith("/answer") else "question"
            ints, texts = ((ANSWER_INTS, ANSWER_TEXTS) if kind == "answer"
                           else (["question_id"], QUESTION_TEXTS))
            for _, pos, v in submissions([r], "/" + kind, "/" + kind + "s", ints, texts):
                if v is None:
                    out.append((seq, pos or 0, None, "invalid", None))
                    continue
                if kind == "answer":
                    k = f"answer:{v['usuario']}:{v['question_id']}:{v['nro_tentativa']}"
                    h = {"question_id": str(v["question_id"]),
                         "alternativa_escolhida": v["alternativa_escolhida"],
                         "datahora": v["datahora"], "usuario": v["usuario"],
                         "nro_tentativa": str(v["nro_tentativa"])}
                    marker = "alternativa_escolhida"
                else:
                    k = f"question:{v['question_id']}"
                    h = {f: v[f] for f in QUESTION_TEXTS}
                    marker = "question_text"
                if marker in store.get(k, {}):
                    out.append((seq, pos, k, "already_exists", None))
                else:
                    store.setdefault(k, {}).update(h)
                    out.append((seq, pos, k, "created", None))
        elif route in item_routes and m in ("PUT", "DELETE", "GET"):
            prefix = item_routes[route]
            k = prefix + r["path_key"] if r["path_key"] is not None else None
            if m == "PUT":
                ints, texts = ((ANSWER_INTS, ANSWER_TEXTS) if prefix == "answer:"
                               else (["question_id"], QUESTION_TEXTS))
                v = validate(parse_body(r["body"]), ints, texts)
                if v is None:
                    out.append((seq, 0, k, "invalid", None))
                elif not exists(k):
                    out.append((seq, 0, k, "not_found", None))
                else:
                    store[k][target[prefix]] = v[target[prefix]]
                    out.append((seq, 0, k, "updated", v[target[prefix]]))
            elif m == "DELETE":
                if exists(k):
                    del store[k]
                    out.append((seq, 0, k, "deleted", None))
                else:
                    out.append((seq, 0, k, "not_found", None))
            else:
                out.append((seq, 0, k, "found" if exists(k) else "not_found", None))
        elif route in ("/answers", "/questions") and m in ("DELETE", "GET"):
            prefix = "answer:" if route == "/answers" else "question:"
            live = [k for k in store if k.startswith(prefix) and store[k]]
            if m == "DELETE":
                for k in live:
                    del store[k]
                out.append((seq, 0, None, "cleared", str(len(live))))
            else:
                out.append((seq, 0, None, "listed", str(len(live))))
        elif m == "GET" and route == "/":
            out.append((seq, 0, None, "ok", None))
        else:
            out.append((seq, 0, None, "unsupported", None))
    return out, store
