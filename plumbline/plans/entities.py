"""Entity resolution: order ids and spellings that name the same thing.

Links are built as stars, never as all pairs of a group: every member of a
group is linked to the group's smallest member, which connects the group with
one edge per member. Connected components then merge groups that share a
member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.text import letters_and_digits, strip_ascii_whitespace
from plumbline.operators.graph import connected_components
from plumbline.session import checkpoint_root
from plumbline.sources.tables import order_lines, shop_orders

KEY = "order_id"

# Spelling keys shorter than this link only to equal ones: one edit between
# short words changes their meaning ('ups' and 'usps' are both carriers).
MIN_SPELLING_KEY = 4


def star_edges(df: DataFrame, member: str, group_cols: list[str]) -> DataFrame:
    """``src, dst`` linking each member to the smallest member of its group."""
    g = df.groupBy(*group_cols).agg(F.min(member).alias("__min"))
    return df.join(g, on=group_cols, how="inner").select(
        F.col(member).alias("src"), F.col("__min").alias("dst")
    )


def canonical_order_id(c):
    """Id text with ASCII white space trimmed and leading zeros removed."""
    return F.regexp_replace(strip_ascii_whitespace(c), r"^0+", "")


def duplicate_order_entities(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that name the same order, through id spelling or identical content.

    Two ids are linked when their canonical texts are equal, or when rows of
    both carry the same non-NULL merchant, order time and cost.
    """
    o = shop_orders(spark, root).where(F.col(KEY).isNotNull())
    ids = o.select(F.col(KEY).alias("node")).distinct()
    by_text = star_edges(
        o.select(KEY, canonical_order_id(F.col(KEY)).alias("__canon")).distinct(), KEY, ["__canon"]
    )
    content = o.where(
        F.col("merchant_id").isNotNull() & F.col("order_dt").isNotNull() & F.col("total_cost").isNotNull()
    ).select(KEY, "merchant_id", "order_dt", "total_cost").distinct()
    by_content = star_edges(content, KEY, ["merchant_id", "order_dt", "total_cost"])
    cc = connected_components(ids, by_text.unionByName(by_content))
    size = cc.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("entity_size"))
    return cc.join(size, on="component").select(
        F.col("node").alias(KEY), F.col("component").alias("entity"), "entity_size"
    )


def _node(field, raw):
    return F.concat(field, F.lit("\u0000"), raw)


def digest(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def spelling_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of raw status and carrier spellings joined by one-character edits.

    A spelling's key is its lower-cased letters and digits. Spellings link when
    their keys are equal, or when both keys have at least four characters and
    are one insert, delete or substitution apart. Candidate pairs come from deletion variants, so
    no pair of unrelated spellings is ever compared:

    * equal keys: every spelling links to the smallest spelling of its key;
    * substitution: keys of equal length that agree after deleting the same
      position all differ only there, so they form a clique and a star
      covers it;
    * insertion: a key equal to a one-character deletion of a longer key.

    A variant is kept as a digest of 128 bits, so the variants of a key take room
    in proportion to its length.
    """
    raw = (
        order_lines(spark, root).select(F.lit("item_status").alias("field"), F.col("item_status").alias("raw"))
        .unionByName(
            shop_orders(spark, root).select(
                F.lit("shipment_carrier").alias("field"), F.col("shipment_carrier").alias("raw")
            )
        )
        .where(F.col("raw").isNotNull())
        .distinct()
        .withColumn("key", letters_and_digits(F.col("raw")))
    )
    # Stored once: the edge branches and the final labelling all read it.
    checkpoint_root(spark)
    nodes = raw.select(_node(F.col("field"), F.col("raw")).alias("node"), "field", "raw", "key").checkpoint()
    # Representative node of each key: its smallest spelling.
    reps = nodes.groupBy("field", "key").agg(F.min("node").alias("rep"))
    same_key = nodes.join(reps, on=["field", "key"]).select(F.col("node").alias("src"), F.col("rep").alias("dst"))

    variants = reps.where(F.length("key") >= MIN_SPELLING_KEY).select(
        "field",
        "key",
        "rep",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.length("key")),
                lambda i: digest(F.concat(F.substring("key", 1, i - 1), F.substr(F.col("key"), i + 1))),
            )
        ).alias("pos", "variant"),
    )
    subst = star_edges(
        variants.select("rep", "field", "pos", F.length("key").alias("len"), "variant"),
        "rep",
        ["field", "len", "pos", "variant"],
    )
    insert = variants.where(F.length("key") > MIN_SPELLING_KEY).join(
        reps.select("field", digest(F.col("key")).alias("variant"), F.col("rep").alias("__short")),
        on=["field", "variant"],
    ).select(F.col("rep").alias("src"), F.col("__short").alias("dst"))

    cc = connected_components(nodes.select("node"), same_key.unionByName(subst).unionByName(insert))
    return nodes.join(cc, on="node").select(
        "field",
        F.col("raw").alias("raw_value"),
        F.substring_index(F.col("component"), "\u0000", -1).alias("family"),
    )
