"""Personal data in text: generators, boosted trees and calibrated thresholds.

Strict patterns with format checks (octets up to 255, the Luhn sum, digit
counts) find e-mail and IP addresses, card and telephone numbers.  They miss
what a strict match swallows or breaks, such as a telephone number with a
number after it.  Loose generators propose such spans too, overlapping ones
included.  Boosted trees learn from the strict matches what each kind looks
like, by format and surroundings, and a threshold for each kind, calibrated
on documents kept from training, selects the proposals to add.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import find_spans, named
from tillroll.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  ``\\G`` lets a match begin right after the last one; else a
#: run of characters is only tried from its start, which keeps long runs fast.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Loose patterns that propose spans of each kind.
PROPOSED = {
    "email": r"(?<![^\s<>(),;:\"'])[^\s<>(),;:\"'@]{1,64}+@[^\s<>(),;:\"'@]{1,255}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9.]*[0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+|00)?[0-9]{1,3}[\x20.-]?\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+])(?:\+|00)[0-9]{1,3}(?:[\x20.-][0-9]{2,4}){2,4}(?![0-9A-Za-z])",
}

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

FEATURES = (
    "length", "digits", "letters", "spaces", "dots", "dashes", "brackets", "plus", "at", "octets", "luhn",
    "letter_before", "letter_after", "named_before",
)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    terms = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column) -> dict[str, Column]:
    """For each kind, the matches of its strict pattern that pass its format check."""
    number = text.rlike("[0-9]")
    octets = f"^{OCTET}(?:\\.{OCTET}){{3}}$"
    return {
        "email": find_spans(text, EMAIL, only_if=text.contains("@")),
        "ip": F.filter(find_spans(text, IP, only_if=number), lambda x: x["value"].rlike(octets)),
        "card": F.filter(find_spans(text, CARD, only_if=number), lambda x: luhn(_digits(x["value"]))),
        "phone": F.filter(
            find_spans(text, PHONE, only_if=text.contains("+")),
            lambda x: F.char_length(_digits(x["value"])).between(9, 15),
        ),
    }


def _features(value: Column, before: Column, after: Column) -> list[Column]:
    def count(pattern: str) -> Column:
        return F.char_length(value) - F.char_length(F.regexp_replace(value, pattern, ""))

    digits = _digits(value)
    columns = (
        F.char_length(value), count("[0-9]"), count(r"\p{L}"), count(r"\s"), count(r"\."), count("-"), count("[()]"),
        value.startswith("+"), value.contains("@"), value.rlike(f"^{OCTET}(?:\\.{OCTET}){{3}}$"),
        F.char_length(digits).between(13, 19) & luhn(digits),
        before.rlike(r"\p{L}$"), after.rlike(r"^\p{L}"),
        before.rlike(r"(?i)(?:mail|phone|tel|call|fax|card|visa|ip|host|address)\W*$"),
    )
    return [F.coalesce(column.cast("double"), F.lit(0.0)).alias(name) for name, column in zip(FEATURES, columns)]


def _propose(text: Column, kind: str) -> Column:
    """Proposed spans of one kind with their surroundings."""

    def describe(x: Column) -> Column:
        before = F.least(x["start"], F.lit(16))
        return F.struct(
            F.lit(kind).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            F.substring(text, x["start"] - before + 1, before).alias("before"),
            F.substring(text, x["end"] + 1, F.lit(4)).alias("after"),
        )

    likely = text.contains("@") if kind == "email" else text.rlike("[0-9]")
    return F.transform(find_spans(text, PROPOSED[kind], only_if=likely), describe)


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def _thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """For each kind, the lowest probability from which on proposals are right often enough."""
    bins = (
        scored.groupBy("kind", F.floor(F.col("chance") * 100).alias("bin"))
        .agg(F.sum("strict").alias("right"), F.count("*").alias("total"))
        .orderBy("kind", F.desc("bin"))
    )
    found: dict[str, float] = {}
    seen: dict[str, tuple[float, int]] = {}
    for row in bins.collect():
        right, total = seen.get(row.kind, (0.0, 0))
        seen[row.kind] = right, total = right + row.right, total + row.total
        if right >= precision * total:
            found[row.kind] = row.bin / 100
    return found


def find_personal_data(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    precision: float = 0.95,
    training_rows: int = 20_000,
) -> DataFrame:
    """One row per document: the id, ``base`` and ``spans``.

    Both are arrays of ``nth, start, end, kind``, sorted by kind, then start.
    ``base`` holds the strict matches; ``spans`` adds selected proposals that
    overlap no strict match.  Where proposals overlap, the likeliest stays.

    The trees are fitted to at most ``training_rows`` proposals, chosen by a
    hash; a proposal counts as right if it is a strict match.  Without right
    and wrong ones to learn from, only strict matches are returned.  Null and
    empty texts have none.  Ids must be unique.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict = F.concat(*(named(spans, kind, nth, kind_first=True) for nth, (kind, spans) in enumerate(strict_spans(text).items())))
    proposed = F.concat(*(_propose(text, kind) for kind in KINDS))
    found = stored(
        docs.select(F.col(id_col).alias("id"), F.array_sort(strict).alias("base"), proposed.alias("proposed")),
        "personal-data",
    )
    proposals = found.where(F.size("proposed") > 0).select(
        "id",
        "base",
        F.explode("proposed").alias("x"),
        (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("calibrates"),
    )
    matches = F.exists(
        "base", lambda b: (b["kind"] == F.col("x.kind")) & (b["start"] == F.col("x.start")) & (b["end"] == F.col("x.end"))
    )
    rows = proposals.select(
        "id",
        "base",
        "calibrates",
        "x.kind",
        "x.start",
        "x.end",
        matches.cast("double").alias("strict"),
        (F.col("x.before").rlike(r"[0-9][\s.-]?$") | F.col("x.after").rlike(r"^[\s.-]?[0-9]")).alias("digit_near"),
        *_features(F.col("x.value"), F.col("x.before"), F.col("x.after")),
    )
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = stored(rows, "proposals")
    # Next to other digits a strict match says little: there it swallows or misses numbers.
    telling = rows.where(~F.col("digit_near"))
    sample = telling.where(~F.col("calibrates")).orderBy(F.xxhash64("id", "start", "kind")).limit(training_rows)
    sample = stored(sample.select("strict", *FEATURES), "training-proposals")
    if sample.select("strict").distinct().count() < 2:
        return found.select(F.col("id").alias(id_col), "base", F.col("base").alias("spans"))
    trees = GBTClassifier(featuresCol="features", labelCol="strict", maxIter=10, maxDepth=4, seed=7)
    model = trees.fit(inputs.transform(sample))
    scored = model.transform(inputs.transform(rows)).withColumn("chance", vector_to_array("probability")[1])
    limit = F.lit(2.0)
    for kind, least in _thresholds(scored.where("calibrates and not digit_near"), precision).items():
        limit = F.when(F.col("kind") == kind, least).otherwise(limit)
    # Strict matches and what overlaps them are settled; this also keeps the lists per document short.
    settled = F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    selected = scored.where(~settled & (F.col("chance") >= limit))
    span = F.struct("chance", "start", "end", "kind")
    added = selected.groupBy("id").agg(F.reverse(F.array_sort(F.collect_list(span))).alias("added"))
    likeliest = F.filter(
        "added",
        lambda x, i: ~F.exists(
            F.slice("added", 1, i), lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])
        ),
    )
    joined = found.select("id", "base").join(added.select("id", likeliest.alias("added")), "id", "left")
    extra = F.concat(
        *(named(_of_kind("added", kind), kind, nth, kind_first=True) for nth, kind in enumerate(KINDS))
    )
    return joined.select(
        F.col("id").alias(id_col),
        "base",
        F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra))).alias("spans"),
    )
