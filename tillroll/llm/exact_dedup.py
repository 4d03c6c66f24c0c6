"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then if their first characters
are, then if their whole content is.  Each step looks only at groups that the
step before left with more than one text; the full hash, the one that reads
all of a text, comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import keyed_rows, stored, with_group_facts, without_rows

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lengths and prefixes are grouped under this many numbers at most, so the
#: list of groups that hold several texts is small enough to broadcast at any
#: corpus size.  Two groups under one number only cost a full hash.
REFINEMENT_GROUPS = 1 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is; null counts as empty.

    ``lower`` does the same in plain ASCII text and is much faster there.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _shared(rows: DataFrame, group: str) -> DataFrame:
    """Numbers of the groups that hold more than one row (at most REFINEMENT_GROUPS)."""
    return rows.groupBy(group).count().where("count > 1").select(group, F.lit(True).alias(f"{group}_shared"))


def _prefix_group(text_col: str, prefix_chars: int) -> Column:
    """Number of the group of texts with this length and lower-cased beginning."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.octet_length(text), ascii_lower(F.substring(text, 1, prefix_chars)))
    return F.pmod(key, F.lit(REFINEMENT_GROUPS))


def refined(docs: DataFrame, *, id_col: str, text_col: str, prefix_chars: int, hash_all: bool) -> DataFrame:
    """Every row's ``id``, ``digest`` and ``in_company``: whether others share its length and then its prefix.

    Only rows in company can have equals.  ``digest`` is null for all others,
    unless ``hash_all`` asks for it everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length_group = F.pmod(F.octet_length(text), F.lit(REFINEMENT_GROUPS))

    by_length = _shared(docs.select(length_group.alias("by_length")), "by_length")
    same_length = docs.select(text.alias("text"), length_group.alias("by_length")).join(
        F.broadcast(by_length), "by_length", "left_semi"
    )
    by_prefix = _shared(
        same_length.select(_prefix_group("text", prefix_chars).alias("by_prefix")), "by_prefix"
    )
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), _prefix_group(text_col, prefix_chars).alias("by_prefix"))
    in_company = F.coalesce("by_prefix_shared", F.lit(False))
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    return rows.join(F.broadcast(by_prefix), "by_prefix", "left").select(
        "id", in_company.alias("in_company"), (digest if hash_all else F.when(in_company, digest)).alias("digest")
    )


def exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 64,
    hash_all: bool = False,
) -> DataFrame:
    """One row per input row: its group of equal texts and the row to keep.

    Texts are equal when identical after lower-casing A-Z.  Columns: the id,
    ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and
    ``digest``, the SHA-256 of the lower-cased text.  ``digest`` is null for
    texts that an earlier step already showed to be alone, unless ``hash_all``
    asks for it everywhere; it is then a mere column of the result, and the
    texts compared by it stay the same.

    Null texts count as empty and equal each other.  Rows with a null id come
    back as a group member with ``kept`` false unless the whole group has null
    ids.  Rows that share an id are each returned.  An empty table gives an
    empty result; other input columns are ignored.
    """
    found = refined(docs, id_col=id_col, text_col=text_col, prefix_chars=prefix_chars, hash_all=hash_all)
    hashed = stored(found, "text-digests")
    groups = stored(
        hashed.where("in_company")
        .groupBy(F.col("digest").alias("group"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
        .where("size > 1"),
        "equal-texts",
    )
    # Texts out of company are alone; their ids spread them over all tasks.
    alone = F.concat(F.lit("id "), F.coalesce(F.col("id").cast("string"), F.lit("")))
    keyed = hashed.withColumn("group", F.when(F.col("in_company"), F.col("digest")).otherwise(alone))
    return with_group_facts(keyed, groups, "group").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("size").isNull() | (F.col("id") == F.col("keep_id")), F.lit(False)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts: one with the largest id.

    Ids can be null or repeated; a row with a null id stays only if no equal text has another.
    """
    rows, row_col = keyed_rows(docs)
    ranked = rows.select(F.struct(F.col(id_col).alias("id"), F.col(row_col).alias("row")).alias("rank"), F.col(text_col).alias("text"))
    found = exact_duplicates(ranked, id_col="rank", text_col="text")
    return without_rows(rows, found.where(~F.col("kept")).select(F.col("rank.row").alias(row_col)), row_col)
