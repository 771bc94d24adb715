"""Finds credentials in texts: known forms by pattern, unknown ones by how random they look.

Three patterns find assigned passwords, cloud access keys and hexadecimal strings. Every other long
string of letters and digits goes through a battery of tests. Its encoding is the smallest alphabet
that holds all its characters. A random string uses the characters of its alphabet evenly
(chi-squared), changes between the alphabet's halves as often as a coin (runs), and its characters
tell nothing of the next ones (serial correlation). A string that fails any of the three is no secret.
The others may still be words that look random by chance, the likelier the shorter they are: each gets
the probability that written text of its length keeps to the alphabet and is spread so evenly, and the
Benjamini-Hochberg procedure keeps the expected share of such words among the finds of a text under
one in a hundred.

Everything is built from column expressions and runs in one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in their order: pattern, the group that is the secret, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
#: Strings that the battery tests: letters and digits, perhaps with the signs of base64.
CANDIDATE, LEAST = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", 20

DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings, the smallest alphabets first, and the share of the letters of written text that each holds.
ALPHABETS = {DIGITS + "ABCDEF": 0.32, SMALL.upper() + "234567": 1.0, DIGITS + SMALL: 1.0, DIGITS + SMALL.upper(): 1.0,
             DIGITS + SMALL.upper() + SMALL: 1.0, DIGITS + SMALL.upper() + SMALL + "+/": 1.0, DIGITS + SMALL.upper() + SMALL + "_-": 1.0}

#: Chance that two letters of written text are equal, in European languages.
COINCIDENCE = 0.065
#: Standard deviations beyond which a test fails, and expected share of words among the finds.
FAILS, FALSE_FINDS = 3.5, 0.01
#: Matches whose places are added up together.
BLOCK = 256


def with_matches(df: DataFrame, name: str, text: Column, kinds: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Adds ``name``: kind, start, end and ``body`` (the group's text) of the matches of all ``kinds``.

    Matches are taken from the left without overlap, then those with too short a group go. Places count
    characters (code points), the end exclusive. They are running totals of the lengths of matches and
    of the texts between, added up within blocks and then over the blocks, as adding to an array copies
    it, which would take the square of the matches.
    """
    found = df.withColumns({f"there_{kind}": text.rlike(pattern) for kind, (pattern, _, _) in kinds.items()})
    matches = [F.when(F.col(f"there_{kind}"), F.struct(
        F.lit(kind).alias("kind"), F.lit(least).alias("least"), F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("body"))) for kind, (pattern, group, least) in kinds.items()]
    found = found.withColumn("kinds__", F.array_compact(F.array(*matches))).drop(*[f"there_{kind}" for kind in kinds])

    def step(column: str, value) -> DataFrame:
        kept = lambda kind: [kind["kind"].alias("kind"), kind["least"].alias("least")]
        return found.withColumn("kinds__", F.transform("kinds__", lambda kind: F.struct(*kept(kind), *[
            made.alias(own) for own, made in zip(column.split(), value(kind))])))

    # The text behind the last match has no match of its own and is cut off.
    found = step("steps", lambda kind: [F.slice(F.zip_with(
        kind["between"], F.zip_with(kind["whole"], kind["body"], lambda whole, body: F.struct(F.length(whole).alias("size"), body.alias("body"))),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match["size"].alias("size"), match["body"].alias("body"))),
        F.lit(1), F.size(kind["whole"]))])
    found = step("blocks", lambda kind: [F.transform(
        F.sequence(F.lit(1), F.size(kind["steps"]), F.lit(BLOCK)), lambda at: F.slice(kind["steps"], at, BLOCK))])
    found = step("blocks before", lambda kind: [kind["blocks"], F.aggregate(
        kind["blocks"], F.array(F.lit(0)), lambda sums, block: F.concat(sums, F.array(F.aggregate(
            block, F.element_at(sums, -1), lambda sum_, one: sum_ + one["gap"] + one["size"]))))])
    nothing = F.array().cast("array<struct<start:int,end:int,body:string>>")
    found = step("spans", lambda kind: [F.flatten(F.zip_with(
        kind["blocks"], F.slice(kind["before"], F.lit(1), F.size(kind["blocks"])), lambda block, first: F.aggregate(
            block, F.struct(first.alias("at"), nothing.alias("found")), lambda sum_, one: F.struct(
                (sum_["at"] + one["gap"] + one["size"]).alias("at"),
                F.concat(sum_["found"], F.array(F.struct((sum_["at"] + one["gap"]).alias("start"), (sum_["at"] + one["gap"] + one["size"]).alias("end"),
                                                         one["body"].alias("body")))).alias("found")),
            lambda sum_: sum_["found"])))])
    spans = F.flatten(F.transform("kinds__", lambda kind: F.transform(
        F.filter(kind["spans"], lambda span: F.length(span["body"]) >= kind["least"]),
        lambda span: F.struct(kind["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["body"].alias("body")))))
    return found.withColumn(name, spans).drop("kinds__")


def tail(z: Column) -> Column:
    """Probability that a normal variable lies below ``z``, within 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * F.pow(z, 3))))


def with_random(df: DataFrame, name: str, spans: str) -> DataFrame:
    """Adds ``name``: those of the column ``spans`` that look random."""
    bare = lambda span: F.rtrim(span["body"], F.lit("="))
    # Strings without a digit are words; those outside all alphabets mix several encodings.
    alphabet = lambda span: F.when(bare(span).rlike("[0-9]"), F.coalesce(*[
        F.when(F.translate(bare(span), letters, "") == "", F.lit(letters)) for letters in ALPHABETS]))
    coded = df.withColumn("coded__", F.filter(F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), bare(span).alias("body"), alphabet(span).alias("alphabet"))),
        lambda span: span["alphabet"].isNotNull() & (F.length(span["body"]) >= LEAST)))
    shares = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])
    numbered = coded.withColumn("coded__", F.transform("coded__", lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.length(span["body"]).cast("double").alias("n"),
        F.length(span["alphabet"]).cast("double").alias("k"),
        F.pow(F.element_at(shares, span["alphabet"]), F.length(F.regexp_replace(span["body"], "[^A-Za-z]", ""))).alias("kept_to"),
        F.transform(F.split(span["body"], "(?!^)(?!$)"), lambda letter: F.instr(span["alphabet"], letter)).alias("codes"))))

    def statistics(span: Column) -> Column:
        codes, n, k = span["codes"], span["n"], span["k"]
        middle, spread = (k + 1) / 2, (k * k - 1) / 12
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda sum_, code: sum_ + F.pow(F.size(F.filter(codes, lambda x: x == code)), F.lit(2)))
        neighbours = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)),
                                lambda one, next_: F.struct(((one > k / 2) != (next_ > k / 2)).cast("double").alias("turn"),
                                                            ((one - middle) * (next_ - middle)).alias("product")))
        summed = F.aggregate(neighbours, F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("products")), lambda sum_, pair: F.struct(
            (sum_["turns"] + pair["turn"]).alias("turns"), (sum_["products"] + pair["product"]).alias("products")))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), n.alias("n"), k.alias("k"), span["kept_to"].alias("kept_to"),
                        (k / n * squares - n).alias("chi"), summed.alias("pairs"), spread.alias("spread"))

    def judged(span: Column) -> Column:
        n, k, chi = span["n"], span["k"], span["chi"]
        uneven = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        turns = (span["pairs"]["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = span["pairs"]["products"] / span["spread"] / F.sqrt(n - 1)
        excess = F.greatest(k * COINCIDENCE - 1, F.lit(0.0))
        as_text = span["kept_to"] * tail((chi - (k - 1) - excess * (n - 1)) / F.sqrt(2 * (k - 1) + 4 * excess * n))
        passed = (F.abs(uneven) <= FAILS) & (F.abs(turns) <= FAILS) & (F.abs(serial) <= FAILS)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.when(passed, as_text).otherwise(1.0).alias("chance"))

    tested = numbered.withColumn("coded__", F.transform("coded__", statistics)).withColumn("coded__", F.transform("coded__", judged))
    ranked = F.transform(F.array_sort(F.transform("coded__", lambda span: span["chance"])), lambda chance, rank: F.when(
        chance <= (rank + 1) * FALSE_FINDS / F.size("coded__"), chance))
    limited = tested.withColumn("limit__", F.coalesce(F.array_max(ranked), F.lit(-1.0)))
    return limited.withColumn(name, F.filter("coded__", lambda span: span["chance"] <= F.col("limit__"))).drop("coded__", "limit__")


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: kind, start and end of each span, by start and then kind.

    The kinds are those of ``KINDS`` and ``random`` for strings that only the tests find. Null and
    empty texts have none; a string of several kinds counts for each; repeated rows are judged each on
    its own. A column named ``secrets`` is replaced.
    """
    own = [F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(documents.columns)]
    found = documents.select(*own, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text__"))
    found = with_matches(found, "spans__", F.col("text__"), KINDS | {RANDOM: (CANDIDATE, 0, LEAST)})
    found = with_random(found.withColumn("candidates__", F.filter("spans__", lambda span: span["kind"] == RANDOM)), "random__", "candidates__")
    known = F.filter("spans__", lambda span: span["kind"] != RANDOM)
    order = F.array(*[F.lit(kind) for kind in [*KINDS, RANDOM]])
    ranked = F.array_sort(F.transform(
        F.concat(F.transform(known, lambda span: F.struct(*[span[name].alias(name) for name in ("kind", "start", "end")])),
                 F.transform("random__", lambda span: F.struct(F.lit(RANDOM).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))),
        lambda span: F.struct(span["start"].alias("start"), F.array_position(order, span["kind"]).alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"))))
    secrets = F.transform(ranked, lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    kept = [F.col(f"column_{i}").alias(name) for i, name in enumerate(documents.columns) if name != "secrets"]
    return found.select(*kept, secrets.alias("secrets"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
