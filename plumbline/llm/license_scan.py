"""Licence notices in texts, by similarity to known wordings.

A passage and a template are compared as sets of word pairs by the Dice
coefficient, twice the pairs in common over the pairs of both. A text that has
too few of a template's pairs can't reach the threshold anywhere, so most
templates need no comparison. Nor do texts without any of the words that every
match must share; those words follow from the templates.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.license_templates import TEMPLATES

LEAST_DICE = 0.8
# Too common in other texts to tell licences apart.
COMMON_WORDS = {"a", "and", "by", "in", "is", "of", "or", "that", "the", "this", "to"}
SEPARATORS = r"[^\p{L}\p{N}]+"
Pairs = set[tuple[str, str]]


def template_pairs(text: str) -> Pairs:
    """Neighbouring words of a template, normalised as the texts are."""
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def marker_words(templates: Sequence[Pairs], least_dice: float) -> list[str]:
    """Words of which every passage similar enough to a template has at least one."""
    markers: set[str] = set()
    for pairs in templates:
        shared = math.ceil(len(pairs) * least_dice / (2 - least_dice) - 1e-9)
        # The longest words are the rarest elsewhere.
        for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (w not in markers, w in COMMON_WORDS, -len(w), w)):
            if sum(not markers.intersection(pair) for pair in pairs) < shared:
                break
            markers.add(word)
    return sorted(markers)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _pairs(text: Column) -> Column:
    """Neighbouring words of a text, in order."""
    words = F.transform(F.filter(F.split(text, SEPARATORS), lambda w: w != ""), F.lower)
    return _let(words, lambda w: F.array_compact(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))))


def _passages(parts: Column) -> Column:
    """First pair and number of pairs of each line and paragraph and of the whole text, given its words with what follows them."""

    def between(breaks: str) -> Column:
        ends = F.array_compact(F.transform(parts, lambda part, i: F.when(part.rlike(breaks), i + 1)))
        return _let(
            F.concat(F.array(F.lit(0)), ends, F.array(F.size(parts))),
            lambda cuts: F.transform(cuts, lambda cut, i: F.struct(cut.alias("at"), (F.get(cuts, i + 1) - cut - 1).alias("n"))),
        )

    whole = F.array(F.struct(F.lit(0).alias("at"), (F.size(parts) - 1).alias("n")))
    found = F.filter(F.concat(between(r"\n"), between(r"\n\s*\n"), whole), lambda p: p["n"] > 0)
    # As single numbers, since Spark compares every struct with every other to find equal ones.
    numbers = F.array_distinct(F.transform(found, lambda p: F.shiftleft(p["at"].cast("long"), 32) + p["n"]))
    return F.transform(numbers, lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("at"), x.bitwiseAND(0xFFFFFFFF).cast("int").alias("n")))


def license_notices(
    docs: DataFrame, text_col: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES, least_dice: float = LEAST_DICE
) -> DataFrame:
    """``docs`` with ``licenses``, an array of ``dice, license, passage``.

    Each template is compared with the lines of a text, its paragraphs, the
    text as a whole, and every run of as many words as the template has, across
    all breaks. A passage reaches from the first to the last word pair in common.
    Of passages that cover each other by more than a third, the one with most pairs
    in common, weighted by similarity, counts, then the last by name. Equal
    passages count once. NULL and empty texts have an empty array.
    """
    sets = [(name, template_pairs(text), len(re.findall(r"[^\W_]+", text)) - 1) for name, text in templates]
    share = least_dice / (2 - least_dice)
    known = F.from_json(
        F.lit(
            json.dumps(
                [
                    {"license": name, "pairs": sorted(map(" ".join, pairs)), "run": run, "least": math.ceil(len(pairs) * share - 1e-9)}
                    for name, pairs, run in sets
                ]
            )
        ),
        "array<struct<license: string, pairs: array<string>, run: int, least: int>>",
    )
    all_pairs = sorted({" ".join(pair) for _, pairs, _ in sets for pair in pairs})
    marker = rf"\b(?:{'|'.join(marker_words([pairs for _, pairs, _ in sets], least_dice))})\b"
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    none = F.array().cast("array<struct<dice: double, license: string, passage: string>>")

    def compared(t: Column, pairs: Column, hits: Column, passages: Column) -> Column:
        """Passages that are similar enough to one template."""

        def runs(places: Column) -> Column:
            # A run that starts with a pair in common has as many of them as any other around it.
            full = F.filter(places, lambda at, i: F.get(places, i + t["least"] - 1) < at + t["run"])
            return F.transform(full, lambda at: F.struct(F.greatest(F.least(at, F.size(pairs) - t["run"]), F.lit(0)).alias("at"), t["run"].alias("n")))

        def match(p: Column) -> Column:
            inside = F.slice(pairs, p["at"] + 1, p["n"])
            return _let(
                F.array_distinct(inside),
                lambda found: _let(
                    F.size(F.array_intersect(t["pairs"], found)),
                    lambda shared: F.struct(shared.alias("shared"), (2 * shared / (F.size(t["pairs"]) + F.size(found))).alias("dice"), p.alias("p")),
                ),
            )

        def bounded(m: Column) -> Column:
            """A match from its first to its last pair in common."""
            inside = F.slice(pairs, m["p"]["at"] + 1, m["p"]["n"])
            places = F.array_compact(F.transform(inside, lambda pair, i: F.when(F.array_contains(t["pairs"], pair), m["p"]["at"] + i)))
            return _let(
                places,
                lambda at: F.struct(
                    (m["shared"] * m["dice"]).alias("weight"), m["dice"].alias("dice"), t["license"].alias("license"),
                    (-F.element_at(at, 1)).alias("before"), (F.element_at(at, -1) + 2).alias("end"),
                ),
            )

        def similar(places: Column) -> Column:
            long_enough = F.filter(passages, lambda p: p["n"] >= t["least"])
            matches = F.transform(F.concat(long_enough, runs(places)), match)
            return F.transform(F.filter(matches, lambda m: m["dice"] >= least_dice), bounded)

        return _let(F.transform(F.filter(hits, lambda h: F.array_contains(t["pairs"], h["pair"])), lambda h: h["at"]), similar)

    def same(a: Column, b: Column) -> Column:
        common = F.least(a["end"], b["end"]) + F.least(a["before"], b["before"])
        # A run from the middle of one copy to the middle of the next shares nearly half with each.
        return 3 * common > F.least(a["end"] + a["before"], b["end"] + b["before"])

    def separate(found: Column) -> Column:
        ranked = F.sort_array(found, asc=False)
        return F.aggregate(
            ranked, F.slice(ranked, 1, 0), lambda kept, m: F.when(F.exists(kept, lambda k: same(k, m)), kept).otherwise(F.array_append(kept, m))
        )

    def notices(pairs: Column, close: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda h: h["pair"].isin(all_pairs))

        def located(parts: Column) -> Column:
            found = _let(
                F.struct(hits.alias("hits"), _passages(parts).alias("passages")),
                lambda x: F.flatten(F.transform(close, lambda t: compared(t, pairs, x["hits"], x["passages"]))),
            )
            passage = lambda m: F.regexp_replace(F.array_join(F.slice(parts, 1 - m["before"], m["end"] + m["before"]), ""), r"\s+[^\p{L}\p{N}]*$", "")
            return F.array_distinct(
                F.transform(_let(found, separate), lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license"), passage(m).alias("passage")))
            )

        return _let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), located)

    def scanned(pairs: Column) -> Column:
        # Most texts have too few pairs of any template, wherever they stand.
        close = _let(
            F.array_intersect(F.lit(all_pairs), pairs),
            lambda present: F.filter(known, lambda t: F.size(F.array_intersect(t["pairs"], present)) >= t["least"]),
        )
        return _let(close, lambda c: F.when(F.size(c) > 0, notices(pairs, c)).otherwise(none))

    # Texts without any marker are done after one search.
    return docs.withColumn("licenses", F.when(F.lower(text).rlike(marker), _let(_pairs(text), scanned)).otherwise(none))
