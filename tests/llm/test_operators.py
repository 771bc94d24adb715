"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows.

Every table holds odd rows too: null, empty and blank texts, one very long text, repeated rows, a
null id, and extra columns whose names the operators use themselves.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quizlake.llm import chat, decontamination, html_blocks, jobs, language_model, mixing, quality, run_index, setsketch, token_files, toxicity
from quizlake.plans.storage import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score string, size long"
SPACED, ALPHANUMERIC = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def low(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up prose with copies, near copies and a passage that many texts share."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choice("aeioubdfgklmnprst") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    say = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    shared, texts = say(60), []
    for _ in range(60):
        words = say(rnd.choice([3, 12, 60, 200])).split()
        texts.append(" ".join(words))
        for _ in range(rnd.choice([0, 0, 1, 4])):
            changed = list(words)
            changed[rnd.randrange(len(words))] = "Änder ung"
            texts.append(" ".join(changed))
        if rnd.random() < 0.3:
            texts.append(f"{say(20)}\n{shared}\t{say(5)}")
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "one", "one one", "one one one one one", "x" * 3000, say(30_000)]
    made = [(i, text, rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "B", None]), -1, "kept", -2) for i, text in enumerate(texts)]
    return [*made, made[3], (made[4][0], "another text under a used id", None, None, 0, "", 0), (None, texts[5], None, "a", 0, "", 0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block", [8192, 3])
def test_near_duplicates_equal_union_find_over_all_pairs(documents, rows, block):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(SPACED, low(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    parent: dict[int, int] = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, (one, *_) in enumerate(rows):
        for j, (other, *_) in enumerate(rows[:i]):
            if None not in (one, other) and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = top(one), top(other)
                parent[max(a, b)] = min(a, b)
    expected = Counter((row[0], len(s), None if row[0] is None else top(row[0])) for row, s in zip(rows, sets))
    found = setsketch.near_duplicate_groups(documents, size=4, block=block)
    assert Counter(map(tuple, found.collect())) == expected


def test_one_document_of_each_group_stays(documents):
    kept = setsketch.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    left = setsketch.near_duplicate_groups(kept.where("doc_id IS NOT NULL AND text <> 'another text under a used id'"))
    assert left.where("doc_id <> component_id").count() == 0


@pytest.mark.parametrize("gathered", [run_index.GATHERED, 20, 0])
def test_repeated_passages_equal_a_scan_of_all_strings(documents, rows, gathered):
    ids = [float("inf") if row[0] is None else row[0] for row in rows]
    texts, first = [(row[1] or "").encode() for row in rows], {}
    for own, text in zip(ids, texts):
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], own), own)
    expected = Counter()
    for own, text in zip(ids, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < own:
                gone[i : i + 50] = True
        expected[own, len(text), int(gone.sum()), bytes(x for x, cut in zip(text, gone) if not cut)] += 1
    found = run_index.remove_repeated_passages(documents, chunks=5, gathered=gathered).collect()
    assert Counter((float("inf") if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == expected


def test_more_text_makes_more_chunks_instead_of_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(run_index, "CHUNK_BYTES", 1000)
    table = spark.range(90).selectExpr("id AS doc_id", "repeat('é', 250) AS text")
    assert run_index.count_chunks(table) == 45
    assert run_index.count_chunks(table.limit(1)) == run_index.count_chunks(table.limit(0)) == 8
    assert run_index.remove_repeated_passages(table).where("n_removed = 500").count() == 89


def test_no_task_gathers_a_line_that_many_texts_share():
    """Made-up texts that have one line in common, with other words around it in each."""
    import pyarrow as pa

    rnd, buckets = np.random.default_rng(2), 8
    say = lambda: rnd.integers(97, 123, 40, np.uint8).tobytes().decode()
    texts = [say() + "all rights reserved by the makers of this page" + say() for _ in range(12_000)]
    chunks = [pa.table({"chunk": pa.array([i] * 6000, pa.int32()), "doc_id": range(6000 * i, 6000 * i + 6000),
                        "text": texts[6000 * i : 6000 * i + 6000]}) for i in range(2)]
    deal = lambda tables: [pa.concat_tables(tables).filter(pa.compute.equal(pa.concat_tables(tables)["bucket"], i)) for i in range(buckets)]
    flags = pa.concat_tables([run_index.find_shared(1000)(x) for x in deal([run_index.send_keys(buckets)(x) for x in chunks])])
    sent = deal([run_index.send_stretches(buckets)(x, flags.filter(pa.compute.equal(flags["chunk"], i))) for i, x in enumerate(chunks)])
    sizes = [sum(x[name].combine_chunks().nbytes for name in x.column_names) for x in sent]
    assert max(sizes) < 1.5 * sum(sizes) / buckets


def test_different_passages_with_alike_hashes_stay(spark):
    """Made-up texts of 50 letters around one passage, of which two agree in half of their hash."""
    rnd = np.random.default_rng(5)
    letters = lambda *shape: rnd.integers(97, 123, shape, np.uint8)
    keys = lambda texts: run_index.cut(texts.ravel(), np.arange(0, texts.size + 1, 50))[2]
    # The passage is one by which texts are filed: the smallest of many by its hash.
    many = letters(20_000, 50)
    least = many[np.argmin(keys(many) * np.uint32(pow(int(run_index.SPREAD), -1, 1 << 32)))]
    filed = [np.hstack([letters(9, 17), np.tile(least[i : i + 16], (9, 1)), letters(9, 17)]) for i in range(35)]
    passage = next(x[0, 17:33] for x in filed if len(set(keys(x).tolist())) == 1)
    texts = letters(400_000, 50)
    texts[:, 17:33] = passage
    ends = np.arange(50, texts.size + 1, 50)
    half = run_index.hash_spans(texts.ravel(), ends - 50, ends) >> np.uint64(32)
    order = np.argsort(half)
    alike = np.flatnonzero(half[order][1:] == half[order][:-1])
    pairs = [(texts[order[i]].tobytes().decode(), texts[order[i + 1]].tobytes().decode()) for i in alike]
    assert pairs and all(a != b for a, b in pairs)
    rows = [(2 * i + k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    found = run_index.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), chunks=2)
    assert found.where("n_removed > 0").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_benchmark_passages_equal_a_scan_of_all_windows(spark, documents, rows, block_bytes):
    items = [(i, " ".join((text or "").split()[k : k + 25])) for i, (_, text, *_) in enumerate(rows[:40]) for k in (0, 9)]
    items += [(900, "one"), (901, None), (902, " "), (None, rows[7][1]), (903, "one one")]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(ALPHANUMERIC, low(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    expected = Counter()
    for row in rows:
        words, hit, named = re.findall(ALPHANUMERIC, low(row[1])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    named |= windows[tuple(words[i : i + size])]
        expected[row[0], len(words), len(hit), tuple(sorted(named - {None}))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    """Made-up items: a name, and a question of eleven words."""
    question = "which river runs through the old town below the stone bridge"
    spark.createDataFrame([(1, "Paris"), (2, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, "We went to Paris in May. Paris was warm."), (2, f"Quiz: {question}?"), (3, "Nothing"), (4, "paris " * 12)]
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_quality_counts_equal_plain_python(documents, rows):
    expected = Counter()
    for row in rows:
        text = row[1] or ""
        words, seen, repeated = re.findall(SPACED, text), set(), 0
        for line in text.split("\n"):
            if re.search(SPACED, line):
                repeated += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        marked = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        expected[row[0], len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(marked)] += 1
    found = quality.judge_quality(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected


def test_language_model_counts_exactly_and_beats_words_alone(documents, rows):
    learn = F.col("doc_id") % 5 != 0
    words = [[*low(row[1]).encode().split(), None] for row in rows]
    seen = Counter(w for row, own in zip(rows, words) if row[0] is not None and row[0] % 5 for w in own)
    total, known = sum(seen.values()), len(seen)
    base = lambda own: sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
    expected = Counter((row[0], len(own), sum(seen[w] > 0 for w in own), total, round(base(own), 6)) for row, own in zip(rows, words))
    found = language_model.score_texts(documents, learn, chunks=4).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score <= 0 for r in found)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_blocks_are_told_apart_by_any_word():
    ends = "the river rose in the night and then it fell again".split()
    vectors = html_blocks.block_vectors([(" ".join([*ends, middle, *ends]), (), 0.0) for middle in ("cookies", "bridge")])
    assert (vectors[0] != vectors[1]).any()


def test_notices_and_footers_without_telling_names_go(spark):
    """A made-up article among elements whose names say nothing."""
    said = ["The flood", "The river rose quickly in the night and the people of the town left their houses.",
            "By the morning the bridge was gone, and nobody could cross to the market.", "Help came from the next valley after two days."]
    article = f"<h1>{said[0]}</h1>" + "".join(f"<p>{text}</p>" for text in said[1:])
    pages = [f"<body><div>{article}</div><div>Copyright 2020 Example Inc. All rights reserved.</div></body>",
             f"<body><div class='x1'>We use cookies to improve your visit. Accept all cookies?</div><div class='x2'>{article}</div>"
             "<div class='x3'><p>Privacy policy</p></div></body>"]
    found = html_blocks.extract_main_text(spark.createDataFrame([(page,) for page in pages], "html string"))
    assert [row.text for row in found.collect()] == ["\n".join(said)] * 2


def walk(read: list[list], learned: list[bool]) -> list[float]:
    """Log10 probabilities of texts (words as bytes, then None) by an automaton of dictionaries."""
    words, followers = Counter(), defaultdict(Counter)
    for own, learn in zip(read, learned):
        for before, word in zip([None, *own], own) if learn else ():
            words[word] += 1
            followers[before][word] += 1
    total, known, less = sum(words.values()), len(words), language_model.DISCOUNT
    growth, scores = np.log(max(known, 1)) / np.log(max(total, 2)), []
    for own in read:
        score = 0.0
        for state, word in zip([None, *own], own):
            fail = 1 / (1 + words[state] ** (1 - growth)) if words[state] else 1
            alone = (words[word] - less if words[word] else less) / total
            score += np.log10((1 - fail) * followers[state][word] / max(words[state], 1) + fail * alone)
        scores.append(score)
    return scores


def test_language_model_scores_equal_a_walk_through_dictionaries(documents, rows):
    words = [[*low(row[1]).encode().split(), None] for row in rows]
    scores = walk(words, [row[0] is not None and row[0] % 5 != 0 for row in rows])
    found = language_model.score_texts(documents, F.col("doc_id") % 5 != 0, chunks=3).collect()
    key = lambda x: (x[0] is None, x[0], x[1], x[2])
    got = sorted(((r.doc_id, r.n_tokens, r.score) for r in found), key=key)
    expected = sorted(((row[0], len(own), score) for row, own, score in zip(rows, words, scores)), key=key)
    assert [x[:2] for x in got] == [x[:2] for x in expected]
    assert [x[2] for x in got] == pytest.approx([x[2] for x in expected], rel=1e-6)


def test_random_letters_are_less_likely_than_text(spark, data_dir):
    """Real texts against made-up ones with as many words of random letters."""
    rnd = random.Random(1)
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").where("length(text) > 100")
    held_out = texts.where("doc_id % 10 = 0").limit(40).collect()
    junk = [(-1 - i, " ".join("".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randint(2, 10))) for _ in row.text.split()))
            for i, row in enumerate(held_out)]
    both = texts.union(spark.createDataFrame(junk, "doc_id long, text string"))
    found = language_model.score_texts(both, F.col("doc_id") % 10 > 0).where("doc_id < 0 OR doc_id % 10 = 0").collect()
    mean = lambda kept: np.mean([r.score / r.n_tokens for r in found if kept(r.doc_id)])
    assert mean(lambda i: i < 0) < mean(lambda i: i >= 0) - 1


def test_token_files_give_back_every_document(documents, rows, tmp_path):
    path = token_files.default_tokenizer()
    encode = Tokenizer.from_file(path).encode
    ids = [[*encode(row[1] or "", add_special_tokens=False).ids, 1] for row in rows]
    expected = Counter((row[0], len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for row, own in zip(rows, ids))
    shards = token_files.write_token_files(documents, f"file://{tmp_path}", path, length=16, shards=3)
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)


def test_mix_meets_targets_and_reruns_agree(documents):
    plan = [r.asDict() for r in mixing.plan_mix(documents, shards=4).documents.collect()]
    taken, targets = Counter(), {}
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in plan))
    mixed = mixing.mix_sources(documents, shards=4)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r["copies"] for r in plan)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(documents, shards=4).collect()))


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    """Made-up documents, of which those of the smaller source are repeated."""
    documents = spark.range(600).selectExpr("id AS doc_id", "concat('text number ', id) AS text", "if(id < 60, 'b', 'a') AS source")
    mixed = saved(corpus_pipeline.mixed(spark, documents, ""), f"{tmp_path}/mixed")
    expected = [r.doc_id for r in mixed.orderBy("mix_shard", "mix_place").collect()]
    found = [r.doc_id for r in corpus_pipeline.tokenized(spark, mixed, "").orderBy("start").collect()]
    assert found == expected and max(Counter(found).values()) == 3
    assert sum(a == b for a, b in zip(found, found[1:])) < 5


def test_words_taken_are_those_of_the_written_mix(spark, documents, tmp_path, monkeypatch):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    plan = mixing.plan_mix(documents.select("doc_id", "text", "source"))
    expected = Counter((r.doc_id, r.size, r.size * r.copies) for r in plan.documents.collect())
    taken = lambda: Counter((r.doc_id, r.size, r.taken) for r in jobs.mixed_sources(spark, str(tmp_path)).collect())
    assert taken() == expected
    monkeypatch.setattr(jobs, "plan_mix", lambda docs: mixing.Mix(plan.documents, plan.placed.where("copy < 0")))
    assert {words for _, _, words in taken()} == {0}


def test_shares_and_quotas():
    assert mixing.share_targets(np.array([10, 100, 100]), np.array([1.0, 1, 1])).tolist() == [30, 90, 90]
    parts = mixing.split_quotas(np.array([5, 90, 0]), 7, np.random.default_rng(1))
    assert parts.sum(axis=0).tolist() == [5, 90, 0] and set(parts.sum(axis=1)) <= {13, 14}


def test_toxicity_ignores_which_group_is_named():
    """Made-up texts in which only insults make a text toxic, but insults mostly come with one group."""
    rnd, texts, labels = random.Random(3), [], []
    for i in range(600):
        toxic = i % 2
        group = "muslims" if rnd.random() < (0.9 if toxic else 0.1) else "neighbours"
        filler = " ".join(rnd.choice("walk talk house river garden music table window".split()) for _ in range(8))
        texts.append(f"{group} {filler}" + (f" {rnd.choice(['idiot', 'scum', 'moron'])}" if toxic and rnd.random() < 0.8 else ""))
        labels.append(toxic)
    import pyarrow as pa

    features = lambda text: toxicity.distinct_features(toxicity.split_words(pa.array([text]), toxicity.LETTERS))[0]
    sets = [features(text) for text in texts]
    change = []
    for penalty in (0.0, 5.0):
        model = toxicity.fit(sets, np.array(labels, float), penalty)
        logit = lambda text: model.weights[toxicity.places(model.features, features(text))].sum()
        change.append(abs(logit("muslims walk") - logit("people walk")))
        assert logit("people walk idiot") > logit("people walk") + 1
    assert change[1] < change[0] / 2


def test_toxicity_scores_odd_rows(documents, empty):
    model = toxicity.train_toxicity(documents.withColumn("toxic", F.col("doc_id") % 2))
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.train_toxicity(empty.withColumn("toxic", F.lit(1))).features.size == 0


def test_conversations_come_back(spark):
    """Made-up turns of control strings and backslashes."""
    rnd = random.Random(1)
    pieces = ["<", "[", "/", "s>", "INST]", "SYS>>", "\\", "</s>", "TURN]", " ", "a", "é", "[/INST]", "<</SYS>>"]
    for _ in range(3000):
        turns = [(rnd.choice(["user", "assistant", "system", "tool", ""]), "".join(rnd.choices(pieces, k=rnd.randrange(7)))) for _ in range(3)]
        made = chat.render_incrementally(turns)
        assert list(chat.read_turns(made.text)) == turns and not made.rewrites_history
        assert [chat.unescape(made.text[a:b]) for a, b in made.contents] == [text for _, text in turns]
    odd = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, None, None, "x")]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].n_turns == 3 and found[None].formatted == "[TURN]  [/TURN] x </s>"


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(f"({role})" for role, _ in turns[:-1]) + (f"({turns[-1][0]}: {turns[-1][1]})" if turns else "")
    assert chat.render_incrementally([("user", "a"), ("assistant", "b")], last_only).rewrites_history


def test_main_text_of_made_up_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/x>Home</a></li></ul></nav>"
        "<div class='cookie notice'>We use cookies</div><article><h1>Tea &amp;\n milk</h1><p>First <b>part.<br><p>Second&nbsp;part.</article>"
        "<div id=comments><p>Great post!</p></div><script>var t='</p>'</script><footer>&copy; me</footer>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<", None)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_blocks.extract_main_text(pages).collect()}
    assert found[1] == "Tea & milk\nFirst part.\nSecond part." and found[2] == found[3] == ""


@pytest.mark.parametrize("inside, texts", [
    ("<svg class='x' />", ["before after"]), ("<svg/>", ["before after"]), ("<svg-icon></svg-icon>", ["before after"]),
    ("<title-bar>bar</title-bar>", ["before bar after"]), ("<svg a='/'><text>drawn</text></svg>", ["before after"]),
    ("<math><mi>x</mi></math>", ["before x after"]), ("<math/>", ["before after"]),
    ("<object data=a>instead</object>", ["before instead after"]), ("<script>var a</script>", ["before after"])])
def test_only_elements_without_text_are_skipped(inside, texts):
    """Made-up pages."""
    assert [text for text, *_ in html_blocks.page_blocks(f"<p>before {inside} after</p><p>end</p>")] == [*texts, "end"]


def test_empty_tables(spark, empty, tmp_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = f"file://{tmp_path}"
    results = [
        setsketch.near_duplicate_groups(empty), setsketch.drop_near_duplicates(empty), run_index.remove_repeated_passages(empty),
        decontamination.find_benchmark_passages(empty, benchmark), quality.judge_quality(empty), mixing.mix_sources(empty),
        language_model.score_texts(empty, F.lit(True)), chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        token_files.read_token_files(token_files.write_token_files(empty, folder, token_files.default_tokenizer())),
    ]
    assert [r.count() for r in results] == [0] * len(results)
