"""Find benchmark questions in documents, also with other numbers, names or units.

A text becomes a template: numbers, units after a number and names within a
sentence turn into typed slots, other words are lower-cased.  Template windows of
documents are joined by hash with those of the benchmark.  Where they meet, the
whole question is compared at that alignment alone, first word by word, then also
with words put in or left out.  What fills its slots must be consistent: one value of
the question stands for one value of the document throughout, and the other way round.

A question is cut into one window more than words of it may differ, so at least one
window is intact in every copy, and documents are searched from every word on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.binding import let
from ledgerlane.llm.scratch import small_side, stored

# Slots in the order in which they are cut out; a unit counts only right after a number.
NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
NUMBER = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
UNIT = (
    r"(?<=#number ) ?(?i:km|cm|mm|metres?|meters?|miles?|feet|foot|inches|inch|kg|grams?|pounds?|ounces?|litres?|liters?|gallons?"
    r"|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent|degrees?)\b"
)
SLOTS = (("#name", NAME), ("#number", NUMBER), ("#unit", UNIT))
SHORT = 7
LONGEST_WINDOW = 4


def _template(text: Column) -> Column:
    for slot, pattern in SLOTS:
        text = F.regexp_replace(text, pattern, f" {slot} " if slot == "#number" else slot)
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}#]+"), lambda x: x != "")


def _fillings(text: Column) -> list[Column]:
    """What fills the slots of each kind, in order."""
    values = []
    for slot, pattern in SLOTS:
        values.append(F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), lambda x: F.lower(F.trim(x))))
        text = F.regexp_replace(text, pattern, f" {slot} " if slot == "#number" else slot)
    return values


def _windows(words: Column, lengths: list[int]) -> Column:
    """Hashes of the windows of each length from every word on, one length after the other; the last windows are cut short."""

    def of_length(words: Column, length: int) -> Column:
        return F.transform(words, lambda x, i: F.xxhash64(F.slice(words, i + 1, length)))

    return let(words, lambda words: F.concat(*[of_length(words, n) for n in lengths]))


def _values(words: Column, fillings: str) -> Column:
    """Value of every word's slot by position; only slots are in the map."""
    places = [F.filter(F.transform(words, lambda x, i: F.when(x == slot, i)), lambda i: i.isNotNull()) for slot, _ in SLOTS]
    count = [F.least(F.size(p), F.size(F.col(fillings)[k])) for k, p in enumerate(places)]
    keys = F.concat(*[F.slice(p, 1, n) for p, n in zip(places, count, strict=True)])
    filled = F.concat(*[F.slice(F.col(fillings)[k], 1, n) for k, n in enumerate(count)])
    return F.map_from_arrays(keys, filled)


def _part(start: Column, length: Column) -> Column:
    """Up to `length` of the document's words from position `start`, which may lie before its first."""
    first = F.greatest(start, F.lit(0))
    return F.slice("words", first + 1, F.greatest(start + length - first, F.lit(0)))


def _bent() -> Column:
    """Positions of the question's words in the document, null where missing, on the best way through the shifts within `slack`.

    Each match counts one and each change of the shift costs one, so words put in or
    left out are followed, but single words that happen to stand nearby are not.
    """
    slack = F.col("slack")
    start = F.transform(
        F.sequence(-slack, slack),
        lambda o: F.struct(F.lit(0).alias("score"), (-F.abs(o)).alias("near"), F.array().cast("array<int>").alias("places")),
    )

    def step(ways: Column, i: Column) -> Column:
        def extend(best: Column) -> Column:
            def one(way: Column, k: Column) -> Column:
                at = i + F.col("shift") + k - slack
                same = F.coalesce(F.get("words", at) == F.get("asked", i), F.lit(False))
                stays = way["score"] >= best["score"] - 1
                return F.struct(
                    (F.greatest(way["score"], best["score"] - 1) + same.cast("int")).alias("score"),
                    way["near"].alias("near"),
                    F.concat(F.when(stays, way["places"]).otherwise(best["places"]), F.array(F.when(same, at))).alias("places"),
                )

            return F.transform(ways, one)

        return let(F.array_max(ways), extend)

    return F.aggregate(F.sequence(F.lit(0), F.size("asked") - 1), start, step, lambda ways: F.array_max(ways)["places"])


def find_leaks(
    rows: DataFrame,
    key: str,
    text: str,
    questions: DataFrame,
    question_key: str,
    question_text: str,
    *,
    share: float = 0.8,
) -> DataFrame:
    """Return `key`, `question_key`, `covered` (share of the question's words found) and `verbatim`, a row for each leak.

    A leak covers at least `share` of the question and fills its slots consistently;
    the other words may be changed, left out or have new ones among them.  Questions of
    fewer than `SHORT` words must be there whole and with their own values, as their
    templates occur by chance.  Null and empty texts on either side match nothing.
    """
    asked = questions.where(F.col(question_key).isNotNull()).select(
        F.col(question_key).alias("question"), _template(F.col(question_text)).alias("asked"), F.array(*_fillings(F.col(question_text))).alias("asked_fill")
    ).where(F.size("asked") > 0).dropDuplicates(["question", "asked"])
    # How many words may differ; the small term keeps a whole product whole.
    slack = F.when(F.size("asked") < SHORT, 0).otherwise(F.size("asked") - F.ceil(F.size("asked") * share - 1e-9).cast("int"))
    asked = asked.withColumns({"asked_values": _values(F.col("asked"), "asked_fill"), "slack": slack}).drop("asked_fill")
    asked = asked.withColumn("window", F.least(F.lit(LONGEST_WINDOW), F.floor(F.size("asked") / (F.col("slack") + 1))).cast("int"))
    asked = stored(asked, "questions")
    lengths = sorted(r.window for r in asked.select("window").distinct().collect()) or [LONGEST_WINDOW]
    starts = F.transform(F.sequence(F.lit(0), F.col("slack")), lambda k: k * F.col("window"))
    sought = asked.select("question", "asked", "window", F.explode(starts).alias("asked_at")).select(
        "question", "asked_at", F.xxhash64(F.slice("asked", F.col("asked_at") + 1, F.col("window"))).alias("hash")
    )
    sought = stored(sought, "question-windows")
    documents = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    there = documents.select("key", _windows(_template(F.col("text")), lengths).alias("hashes"))
    there = there.withColumn("words", (F.size("hashes") / len(lengths)).cast("int")).select("key", "words", F.posexplode("hashes").alias("at", "hash"))
    met = there.join(sought, "hash").groupBy("key", "question").agg(F.collect_set(F.col("at") % F.col("words") - F.col("asked_at")).alias("shifts"))
    met = met.groupBy("key").agg(F.collect_list(F.struct("question", "shifts")).alias("met"))
    met = stored(met, "leak-candidates")
    near = (
        documents.join(small_side(met), "key")
        .select("key", "met", _template(F.col("text")).alias("words"), F.array(*_fillings(F.col("text"))).alias("fill"))
        .withColumn("values", _values(F.col("words"), "fill"))
        .select("key", "words", "values", F.explode("met").alias("m"))
        .select("key", "words", "values", "m.question", F.explode("m.shifts").alias("shift"))
        .join(small_side(asked), "question")
    )
    # Words of the question that the document has anywhere near; a quick bound on what an alignment can cover.
    around = F.size(F.filter("asked", lambda x, i: F.array_contains(_part(i + F.col("shift") - F.col("slack"), 2 * F.col("slack") + 1), x)))
    near = near.where(around >= F.size("asked") - F.col("slack"))
    straight = F.transform("asked", lambda x, i: F.when(F.get("words", i + F.col("shift")) == x, i + F.col("shift")))
    found = near.withColumn("places", F.explode(F.array(straight, _bent()))).withColumn(
        "slots",
        F.filter(
            F.transform("places", lambda j, i: F.struct(F.col("asked_values")[i].alias("asked"), F.col("values")[j].alias("found"))),
            lambda p: p["asked"].isNotNull() & p["found"].isNotNull(),
        ),
    )
    distinct = F.size(F.array_distinct("slots"))
    consistent = (distinct == F.size(F.array_distinct("slots.asked"))) & (distinct == F.size(F.array_distinct("slots.found")))
    return (
        found.withColumns({"matched": F.size(F.array_distinct(F.array_compact("places"))), "own": ~F.exists("slots", lambda p: p["asked"] != p["found"])})
        .where((F.col("matched") >= F.size("asked") - F.col("slack")) & consistent & (F.col("own") | (F.size("asked") >= SHORT)))
        .groupBy("key", "question")
        .agg(F.max(F.col("matched") / F.size("asked")).alias("covered"), F.max("own").alias("verbatim"))
        .select(F.col("key").alias(key), F.col("question").alias(question_key), "covered", "verbatim")
    )
