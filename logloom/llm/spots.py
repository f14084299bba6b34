"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) with the next content words behind it.  Running text is
full of anchors while menus, tables and code are not, so the set of a text's spots follows
its prose.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au de des du elle en et il la le les par pour que qui sur un une "
    "als auf das dem den der die ein eine ist mit nicht und von zu "
    "con del el es las los no por se su y"
).split()
CHAIN_WORDS = 2
_ANCHOR = r" ({})(?= )".format("|".join(sorted(ANCHORS)))


def spot_set(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """Sorted distinct spots of a whole text, as 32-bit hashes (array<int>).

    Words are lower-cased runs of letters and digits.  A chain takes the next `chain_words`
    words that are not anchors, across at most three anchors.  A text without an anchor, the
    empty text and null (as empty) have one spot, made of all their words, so equal texts
    have equal sets and no set is empty."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.regexp_replace(words, "^  ", " ")
    anchors = F.regexp_extract_all(words, F.lit(_ANCHOR), F.lit(1))
    # content words between anchors, cut to what a chain can use; each starts with a blank
    runs = F.transform(F.split(words, _ANCHOR), lambda run: F.substring_index(run, " ", chain_words + 1))

    # `runs` is used for every anchor: bind it once by passing it through a one-element array
    spots = F.transform(F.array(F.struct(anchors.alias("anchors"), runs.alias("runs"))), lambda t: _spots(t, chain_words))[0]
    return F.array_sort(F.array_distinct(F.when(F.size(spots) > 0, spots).otherwise(F.array(F.hash(words)))))


def _spots(parts: Column, chain_words: int) -> Column:
    def spot(anchor: Column, i: Column) -> Column:
        chain = F.trim(F.array_join(F.slice(parts["runs"], i + 2, F.lit(chain_words + 1)), ""))
        return F.hash(anchor, F.substring_index(chain, " ", chain_words))

    return F.transform(parts["anchors"], spot)


def fingerprint(spots: Column) -> Column:
    """A spot set as text: eight hexadecimal digits for each spot."""
    digits = F.transform(spots, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.array_join(digits, "")


def length_class(spots: Column, at_least: float) -> Column:
    """Partition of a set by its size: sets that are `at_least` alike lie in the same or in
    neighbouring classes."""
    return F.floor(F.log(F.size(spots)) / F.log(F.lit(1 / at_least)))


def likeness(a: Column, b: Column, at_least: float | None = None) -> Column:
    """Jaccard similarity of two spot sets.

    A search that wants no pair below `at_least` may say so: sets whose sizes alone keep them
    below it are then not compared and give 0."""
    common = F.size(F.array_intersect(a, b))
    value = common / (F.size(a) + F.size(b) - common)
    if at_least is None:
        return value
    far = F.abs(length_class(a, at_least) - length_class(b, at_least)) > 1
    short = F.least(F.size(a), F.size(b)) < F.greatest(F.size(a), F.size(b)) * at_least
    return F.when(far | short, F.lit(0.0)).otherwise(value)
