"""Secrets in texts: patterns, and character Markov models of random strings.

Three patterns name most secrets. Others are found by how unlikely they are as words: two models
of which character follows which, one of random strings and one of ordinary identifiers, are
compared on every long run of key characters by the log of their likelihood ratio.

All work is done by DataFrame functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "A-Za-z0-9+/_=-"
#: Kind, pattern, and which group must have how many characters.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Runs of key characters that the models judge: shorter ones say too little.
CANDIDATE = ("random", rf"(?<![{KEY}])[{KEY}]{{20,}}", 0, 20)
#: Mean log-likelihood ratio for each pair of characters from which on a run counts as random.
THRESHOLD = 0.9
#: Strings from which the models learn, with their labels.
ORDINARY = rf"(?<![{KEY}])[{KEY}]{{4,}}"
CHARACTERS = 128
#: Occurrences added to each transition, of ordinary and of random strings.
PRIOR = (0.5, 20.0)
SPAN = "struct<start:int,kind:int,end:int,value:string>"


#: Items that one step of a long walk takes. Results are copied once a step, not once an item.
BLOCK = 128


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once: inside a loop Spark would compute it in each turn."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    starts = lambda known: F.when(F.size(known) > 0, F.sequence(F.lit(0), F.size(known) - 1, F.lit(BLOCK)))
    return _let(items, lambda known: F.transform(
        F.coalesce(starts(known), F.array().cast("array<int>")), lambda at: F.slice(known, at + 1, F.lit(BLOCK))))


def _walk(items: Column, state: Column, step, result: str, finish=lambda state: F.array()) -> Column:
    """Go through an array with a state, and join what the steps give.

    ``step`` takes state and item, and gives the next state and an array of ``result``; so does
    ``finish`` with the last state.
    """
    none = F.array().cast(f"array<{result}>")

    def one(inner: Column, item: Column) -> Column:
        after, found = step(inner["state"], item)
        return F.struct(after.alias("state"), F.concat(inner["found"], found.cast(f"array<{result}>")).alias("found"))

    def block(outer: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(outer["state"].alias("state"), none.alias("found")), one,
                           lambda inner: F.struct(inner["state"].alias("state"), F.concat(
                               outer["found"], F.array(inner["found"])).alias("found")))

    start = F.struct(state.alias("state"), F.array(none).alias("found"))
    return F.aggregate(_blocks(items), start, block, lambda outer: F.concat(
        F.flatten(outer["found"]), finish(outer["state"]).cast(f"array<{result}>")))


def _spans(text: Column, place: int, pattern: str, group: int, least: int) -> Column:
    """Matches as an array of start, kind, end and value, in order.

    Spark gives matches and the texts between them, but not where they are; their lengths do.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["between"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("kind"), end.alias("end"),
                        part["value"].alias("value")).cast(SPAN)
        return end, F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(
            F.array().cast(f"array<{SPAN}>"))

    return F.when(text.rlike(pattern), _walk(parts, F.lit(0), add, SPAN)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _apart(spans: Column, known: Column) -> Column:
    """Those of ``spans``, which don't overlap each other, that overlap none of ``known``.

    All are gone through by start; a span waits until the next known one shows that it ends before.
    """
    own = F.lit(len(PATTERNS))
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("waiting"))

    def add(state: Column, span: Column) -> tuple[Column, Column]:
        waiting, is_own = state["waiting"], span["kind"] == own
        clear = waiting.isNotNull() & (is_own | (waiting["end"] <= span["start"]))
        after = F.struct(F.when(is_own, state["reach"]).otherwise(F.greatest(state["reach"], span["end"]))
                         .alias("reach"),
                         F.when(is_own & (span["start"] >= state["reach"]), span).alias("waiting"))
        return after, F.when(clear, F.array(waiting)).otherwise(none)

    return _let(spans, lambda spans: F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(
        _walk(F.array_sort(F.concat(known, spans)), start, add, SPAN, lambda state: F.when(
            state["waiting"].isNotNull(), F.array(state["waiting"])).otherwise(none))))


def _known(text: Column) -> Column:
    return F.array_sort(F.concat(*(_spans(text, place, *rule[1:]) for place, rule in enumerate(PATTERNS))))


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Training strings from all texts: ``value``, ``random``, ``number``.

    What the patterns find is random; all other words are ordinary, also those of texts without a
    secret. Otherwise few secrets would leave the model of ordinary strings with little to learn from.
    """
    rows = documents.select("text", F.transform(
        _known(F.col("text")), lambda span: span["value"]).alias("secrets"))
    words = F.array_except(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), F.col("secrets"))
    labelled = F.concat(*(F.transform(strings, lambda value: F.struct(
        value.alias("value"), F.lit(random).alias("random")))
        for strings, random in ((F.col("secrets"), True), (words, False))))
    return (rows.select(F.explode(labelled).alias("row")).groupBy("row.value", "row.random")
            .agg(F.count("*").alias("number")))


def _pair(first: Column, second: Column) -> Column:
    return F.ascii(first) * CHARACTERS + F.ascii(second)


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character following each other one.

    ``strings`` has ``value``, ``random`` (its label) and ``number`` (how often it was seen). Each
    model also expects every character after every other one: ``PRIOR`` says how often, more for
    random strings, of which no sample shows all alphabets. With no strings all ratios are 0.
    """
    value = F.col("value")
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda at: _pair(
        F.substring(value, at, F.lit(1)), F.substring(value, at + 1, F.lit(1))))
    counts = (strings.where("length(value) > 1 and value rlike '^[ -~]+$'")
              .select("random", "number", F.explode(pairs).alias("pair"))
              .groupBy("pair").pivot("random", [False, True]).agg(F.sum("number")).collect())
    seen = [[number] * CHARACTERS ** 2 for number in PRIOR]
    for pair, *numbers in counts:
        for label, number in enumerate(numbers):
            seen[label][pair] += number or 0
    ratios = []
    for start in range(0, CHARACTERS ** 2, CHARACTERS):
        ordinary, random = (row[start:start + CHARACTERS] for row in seen)
        scale = math.log(sum(ordinary) / sum(random))
        ratios += [math.log(b / a) + scale for a, b in zip(ordinary, random)]
    return ratios


def _unlikely(value: Column, ratios: list[float], threshold: float) -> Column:
    """Whether a string is likelier as a random one. The ratios are one constant array."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, at: total + F.get(
        table, _pair(F.substring(value, at, F.lit(1)), F.substring(value, at + 1, F.lit(1)))))
    return total >= threshold * (F.length(value) - 1)


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(rule[0]) for rule in (*PATTERNS, CANDIDATE)))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")


def find_secrets(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add what the patterns and the models find in every whole text.

    Keeps all columns of ``documents`` and adds the array columns ``known`` (spans of the patterns)
    and ``secrets`` (these, and random strings that overlap none of them), both by start and kind.
    Columns of these names are replaced. A null or empty text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.withColumn("known", _known(text))
    random = F.filter(_spans(text, len(PATTERNS), *CANDIDATE[1:]),
                      lambda span: _unlikely(span["value"], ratios, threshold))
    random = _apart(random, F.col("known"))
    return rows.withColumn("secrets", F.array_sort(F.concat("known", random)))


def secret_report(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Counts and positions of secrets, one row per input row.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the patterns' spans,
    written as in ``spans``) and ``spans`` (all spans as ``kind:start:end``, joined by commas).
    """
    found = find_secrets(documents.select("doc_id", "text"), ratios, threshold)
    number = lambda place: F.size(F.filter("known", lambda span: span["kind"] == place)).cast("long")
    return found.select(
        F.col("doc_id").cast("long"),
        *(number(place).alias(f"n_{rule[0]}") for place, rule in enumerate(PATTERNS)),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def without_secrets(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``documents`` with every secret in their text replaced by ``<secret>``.

    Rows without one are unchanged, null texts too; all columns stay.
    """
    found = find_secrets(documents.select(F.struct("*").alias("row"), "text"), ratios, threshold)
    text, gap = F.col("text"), "struct<start:int,end:int>"

    def keep(at: Column, span: Column) -> tuple[Column, Column]:
        # Overlapping spans leave one mark.
        before = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.greatest(at, span["end"]), F.when(
            span["start"] >= at, F.array(before)).otherwise(F.array().cast(f"array<{gap}>"))

    def cut(part: Column) -> Column:
        # Taking a piece from a long text is slow, so many are taken from one stretch of it.
        begin = part[0]["start"]
        return _let(F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin),
                    lambda stretch: F.concat(F.array_join(F.transform(part, lambda own: F.substring(
                        stretch, own["start"] - begin + 1, own["end"] - own["start"])), "<secret>"),
                        F.lit("<secret>")))

    gaps = _walk(F.col("secrets"), F.lit(0), keep, gap)
    last = F.array_max(F.transform("secrets", lambda span: span["end"]))
    cleaned = F.concat(F.array_join(F.transform(_blocks(gaps), cut), ""),
                       F.substring(text, last + 1, F.length(text)))
    cleaned = F.when(F.size("secrets") > 0, cleaned).otherwise(text)
    return found.select(*(cleaned.alias(name) if name == "text" else F.col("row")[name].alias(name)
                          for name in documents.columns))
