"""Line runs that stand in more than one place, by prefix doubling.

The documents are one long sequence of line ids. Its suffixes are sorted by
prefix doubling: the runs of 2^k lines that start at each place get names, and
a pair of neighbouring names makes the name for twice the length. A run is
named after the first place where it stands, so each name is also an interval
of suffixes that share that many lines. The intervals of runs with enough
words give the repeated passages; every copy but the first is deleted.

Lines that stand nowhere else end all runs and drop out before the doubling,
which therefore works on repeated text alone. Names are found by grouping and
joining, never by gathering a line's copies, so a very common line is no task's
burden. A passage never needs more lines than words, which bounds the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.storage import stored

LEAST_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _numbered_lines(text: Column) -> Column:
    """Lines with a word, each with its number in the text, and an end mark without one."""
    lines = F.transform(
        F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"), F.unhex(F.md5(line)).alias("id"))
    )
    end = F.struct(F.lit(-1).alias("line"), F.lit(0).alias("words"), F.unhex(F.lit("")).alias("id"))
    return F.concat(F.filter(lines, lambda x: x["words"] > 0), F.array(end))


def _named(runs: DataFrame, by: list[str]) -> DataFrame:
    """``place, name`` of the runs that stand in several places; the name is the first of them."""
    names = runs.groupBy(*by).agg(F.min("place").alias("name"), F.count("*").alias("copies")).where("copies > 1")
    # Spark can split a very common run's rows among tasks if both sides of the join are tables, not if one is a grouping.
    return runs.join(stored(names.drop("copies"), "names"), by).select("place", "name")


def run_names(lines: DataFrame, longest: int) -> DataFrame:
    """``level, place, name`` of the repeated runs of 2^level lines, up to ``longest`` lines."""
    level = stored(_named(lines.where("line >= 0"), ["id"]), "line-names")
    levels = [level.withColumn("level", F.lit(0))]
    while 2 ** len(levels) <= longest:
        half = 2 ** (len(levels) - 1)
        second = level.select((F.col("place") - half).alias("place"), F.col("name").alias("next"))
        pairs = level.withColumnRenamed("name", "start").join(second, "place")
        level = stored(_named(pairs, ["start", "next"]), "line-names")
        levels.append(level.withColumn("level", F.lit(len(levels))))
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def _passages(lines: DataFrame, least_words: int) -> DataFrame:
    """``row, place, length`` of the shortest runs with enough words from each line on, and up to each line.

    Together those within a longer run cover it. Every line has a word, so
    frames over the count of words hold ``least_words`` lines at most.
    """
    in_order = Window.partitionBy("row").orderBy("place")
    lines = lines.where("line >= 0").withColumn("through", F.sum("words").over(in_order)).withColumn("before", F.col("through") - F.col("words"))
    onward = Window.partitionBy("row").orderBy("before").rangeBetween(0, least_words - 1)
    back = Window.partitionBy("row").orderBy("through").rangeBetween(1 - least_words, 0)
    runs = lines.select(
        "row",
        *(
            F.struct(start.alias("place"), F.count("*").over(frame).alias("length"), F.sum("words").over(frame).alias("words")).alias(name)
            for name, frame, start in (("from", onward, F.col("place")), ("to", back, F.min("place").over(back)))
        ),
    )
    runs = runs.select("row", F.explode(F.array("from", "to")).alias("run")).select("row", "run.*")
    return runs.where(F.col("words") >= least_words).select("row", "place", F.col("length").cast("int")).distinct()


def repeated_passages(lines: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``row, place, length`` of line runs with at least ``least_words`` words that stand earlier, too."""
    names = stored(run_names(lines, least_words), "run-names")
    # Two runs of 2^level lines, one from the start and one up to the end, cover a passage.
    level = F.floor(F.log2("length")).cast("int")
    runs = _passages(lines, least_words).withColumn("level", level)
    runs = runs.withColumn("tail", F.expr("place + length - shiftleft(1, level)"))
    tails = names.select("level", F.col("place").alias("tail"), F.col("name").alias("tail_name"))
    runs = stored(runs.join(names, ["level", "place"]).join(tails, ["level", "tail"]), "passages")
    key = ["length", "name", "tail_name"]
    first = stored(runs.groupBy(*key).agg(F.min("place").alias("first")), "first-places")
    return runs.join(first, key).where("place > first").select("row", "place", "length")


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated passages, and with ``removed_lines``, their number per text.

    A passage is a run of whole lines with at least ``least_words`` words; blank
    lines in between don't count. The first copy in the order of the table
    stays. Texts keep their other lines as they are; NULL and empty texts stay
    NULL and empty.
    """
    rows = stored(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows"
    )
    text = F.col(f"doc.`{text_col}`")
    lines = rows.select("row", F.explode(_numbered_lines(text)).alias("line")).select("row", "line.*")
    # Places follow the lines of a text without gaps; the end marks keep texts apart.
    lines = stored(lines.withColumn("place", F.monotonically_increasing_id()), "lines")
    copies = repeated_passages(lines, least_words).select(F.explode(F.expr("sequence(place, place + length - 1)")).alias("place")).distinct()
    removed = lines.join(copies, "place").groupBy("row").agg(F.collect_list("line").alias("removed"))
    every = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("removed"))
    clean = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(every, i)), "\n"))
    return rows.join(removed, "row", "left").select(
        *(clean.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns),
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"),
    )
