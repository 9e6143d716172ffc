"""Find benchmark passages in training documents, tolerating word substitutions.

A document overlaps a benchmark item if 11 words match in some window of 13 aligned positions.
Spaced seeds (Ma, Tromp and Li, 2002) generate the candidates: a mask hashes the words at its ones
and ignores those at its zeros, and for any two mismatch positions, at least one mask avoids both.
Documents and items are joined on their seeds, and the context around each hit is then verified.

A seed that occurs in many benchmark contexts, such as a question stem, would fan out every
document containing it to all of those contexts. Such seeds are joined with a secondary key, one
for each choice of five more words that would complete an overlap. This is lossless and only joins
true overlaps. An item too short to fill a window is a single seed and must match in full.

A size-bounded Bloom filter of the benchmark's keys prunes nearly all document keys before the
join. It does not affect the results.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    split_batches_by_bytes,
)
from halfstar.llm.bloom import (
    build_bloom_filter,
    bloom_might_contain,
    probe_bloom_filter,
)
from halfstar.llm.columns import (
    let,
    packed,
    row_key,
    text_digest,
    unpack_row,
    sanitise_text,
)
from halfstar.llm.words import Words, split_words
from halfstar.operators.joins import lookup_join, semi_join, anti_join
from halfstar.runtime import materialize, materialize_all

# Shorter items can match by chance, so they do not mark a document as contaminated.
MIN_WORDS = 6

# Seeds with more benchmark contexts than this are joined with secondary keys.
MOST_CONTEXTS = 8

SEEDS_PER_BATCH = 1 << 12
SEEDS = (
    "probe LONG, seed LONG, word LONG, span LONG, start LONG, end LONG, n_words LONG, "
    "context ARRAY<INT>"
)
PASSAGE = ["seed", "expected", "needed"]


class SeedFamily(NamedTuple):
    """Spaced seed masks, with the window size and substitution count they are lossless for."""

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2

    @property
    def needed(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions

    def picks(self) -> list[list[int]]:
        """Return the offsets of the ones in each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def around(self) -> np.ndarray:
        """Return the offsets from a seed's first word covered by any window containing the seed."""
        return np.arange(
            min(offsets[-1] for offsets in self.picks()) + 1 - self.window, self.window
        )

    def completions(self, offsets: list[int]) -> np.ndarray:
        """Return a boolean row over `around` for each way to extend a mask to `needed` words."""
        n_extra = max(self.needed - len(offsets), 0)
        starts = range(offsets[-1] + 1 - self.window, 1)
        unused = (
            sorted(set(range(start, start + self.window)) - set(offsets))
            for start in starts
        )
        combos = sorted(
            {
                combo
                for positions in unused
                for combo in itertools.combinations(positions, n_extra)
            }
        )
        return np.array([np.isin(self.around(), combo) for combo in combos])

    def is_lossless(self) -> bool:
        """Return whether, for any substitution positions, some mask placement avoids them all."""
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.picks()
            for start in range(self.window - offsets[-1])
        ]
        mismatch_sets = itertools.combinations(range(self.window), self.substitutions)
        return all(
            any(ones.isdisjoint(mismatches) for ones in placements)
            for mismatches in mismatch_sets
        )


class _BenchmarkIndex(NamedTuple):
    """A benchmark indexed for joining against documents.

    `items` is `[*PASSAGE, item_id, item_word]`: every seed with its context and position.
    `probes` is `[probe, group]`: the join keys. `groups` is `[group, *PASSAGE, is_spare]`: the
    passages to verify for each key. Passages that share a secondary key all verify the same way,
    so all but one are marked as redundant by `is_spare`.
    """

    items: DataFrame
    probes: DataFrame
    groups: DataFrame
    sower: _SeedExtractor


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return `[doc_id, item_id, start, end, n_words, agreeing]` per document, item and alignment.

    `start` and `end` are code point offsets in the document, `n_words` is the word count between
    them, and `agreeing` is the maximum number of matching words in one window. Case and punctuation
    are ignored. An item too short for a window must match in full, with no minimum length. Text
    without words, including null or empty text, matches nothing. All items that share a passage are
    listed. Duplicate rows count once, extra columns are ignored, and the result is empty if either
    input is empty.
    """
    index = _build_index(benchmark, family, min_words=1)
    hits = lookup_join(
        materialize(_find_verified_hits(docs, index)), index.items, PASSAGE
    )
    alignment = (col("word") - col("item_word")).alias("alignment")
    overlaps = hits.groupBy("key", "doc_id", "item_id", alignment).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max(col("word") + col("span")) - F.min("word")).alias("n_words"),
        F.max("agreeing").alias("agreeing"),
    )
    return overlaps.drop("key", "alignment")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return `[doc_id, contaminated, n_items, longest_overlap, n_short_items]` for every row.

    Items shorter than `min_words` are counted separately and do not contaminate a document.
    Rows with the same `doc_id` get the same result.
    """
    item = struct("item_id")
    is_long_enough = col("agreeing") >= min(min_words, family.needed)
    per_doc = find_overlaps(docs, benchmark, family).groupBy("doc_id")
    metrics = {
        "n_items": count_distinct(when(is_long_enough, item)),
        "longest_overlap": F.max(when(is_long_enough, col("n_words"))),
        "n_short_items": count_distinct(when(~is_long_enough, item)),
    }
    per_doc = materialize(
        per_doc.agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    flagged = lookup_join(docs.select("doc_id"), per_doc, "doc_id").fillna(
        0, list(metrics)
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *metrics
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop rows whose own text overlaps an item of at least `min_words`, without deduplicating."""
    index = _build_index(benchmark, family, min_words)
    hits = _find_verified_hits(
        docs, index._replace(groups=index.groups.filter("NOT is_spare"))
    )
    contaminated_keys = materialize(hits.select("key").distinct())
    rows = packed(docs, key=row_key(text_digest()))
    maybe_contaminated = bloom_might_contain(contaminated_keys, "key")
    false_positives = rows.filter(maybe_contaminated).join(
        contaminated_keys, "key", "left_anti"
    )
    return unpack_row(rows.filter(~maybe_contaminated)).union(
        unpack_row(false_positives)
    )


def _build_index(
    benchmark: DataFrame, family: SeedFamily, min_words: int
) -> _BenchmarkIndex:
    """Index the items that have at least `min_words` words, or enough to match a window."""
    if not family.is_lossless():
        raise ValueError(f"these masks would miss overlaps: {family}")
    texts = benchmark.select("item_id", sanitise_text().alias("text"))

    def extract_passages(extractor: _SeedExtractor) -> DataFrame:
        seeds = extractor.sow(texts).withColumn(
            "needed", least("n_words", lit(family.needed))
        )
        return seeds.withColumnsRenamed({"context": "expected", "word": "item_word"})

    extractor = _SeedExtractor(family, lengths=range(min_words, family.needed))
    items = materialize(
        extract_passages(extractor).select(*PASSAGE, "item_id", "item_word")
    )
    contexts = items.select(PASSAGE).distinct()
    context_counts = contexts.groupBy("seed", "needed").agg(count("*").alias("n"))
    max_contexts = dict(context_counts.groupBy("needed").agg(F.max("n")).collect())
    extractor = extractor._replace(
        lengths=sorted(max_contexts.keys() - {family.needed})
    )

    def group_by_seed(contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
        groups = contexts.select(col("seed").alias("group"), *PASSAGE)
        probes = groups.select(col("seed").alias("probe"), "group").distinct()
        return probes, groups.withColumn("is_spare", lit(False))

    tables = group_by_seed(contexts)
    if max_contexts.get(family.needed, 0) > MOST_CONTEXTS:
        frequent = context_counts.filter(
            (col("n") > MOST_CONTEXTS) & (col("needed") == family.needed)
        )
        frequent = materialize(frequent.drop("n"))
        extractor = extractor._replace(
            frequent=build_bloom_filter(frequent.select("seed"))
        )
        secondary_probes = materialize(
            extract_passages(extractor)
            .filter("probe != seed")
            .select("probe", *PASSAGE)
        )
        seed_tables = group_by_seed(anti_join(contexts, frequent))
        frequent_probes = semi_join(secondary_probes, frequent)
        tables = map(
            DataFrame.unionByName, seed_tables, _group_by_secondary_key(frequent_probes)
        )
    probes, groups = materialize_all(*tables)
    extractor = extractor._replace(wanted=build_bloom_filter(probes.select("probe")))
    return _BenchmarkIndex(items, probes, groups, extractor)


def _group_by_secondary_key(secondary_probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `[probe, *PASSAGE]` into probes and groups, one group per distinct set of passages."""
    passage_hash = xxhash64(to_json(struct(*PASSAGE)))
    secondary_probes = materialize(
        secondary_probes.distinct().withColumn("passage", passage_hash)
    )
    probes = secondary_probes.groupBy("probe").agg(
        bit_xor("passage").alias("group"),
        F.min("passage").alias("first"),
        count("*").alias("n"),
    )
    probes = materialize(probes)
    is_spare = (col("passage") != col("first")).alias("is_spare")
    groups = lookup_join(secondary_probes, probes, "probe", counts="n").select(
        "group", *PASSAGE, is_spare
    )
    return probes.select("probe", "group"), groups.distinct()


def _candidates(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Join each seed of `docs` to every `PASSAGE` it must be verified against."""
    texts = docs.select(
        "doc_id", row_key(text_digest()).alias("key"), sanitise_text().alias("text")
    )
    hits = lookup_join(
        materialize(index.sower.sow(texts).drop("seed")), index.probes, "probe"
    )
    hits = materialize(hits.filter("group IS NOT NULL").drop("probe").distinct())
    return lookup_join(hits, index.groups, "group")


def _find_verified_hits(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return the seeds of `docs` that match a `PASSAGE`, verified once per passage, not per item."""
    # Wrapping this in a generator stops the optimiser from re-evaluating it in the filter.
    n_matching = explode(array(_count_matching_words(index.sower.family.window))).alias(
        "agreeing"
    )
    scored = _candidates(docs, index).select("*", n_matching).drop("context")
    return scored.filter(col("agreeing") >= col("needed"))


def _count_matching_words(window: int) -> Column:
    """Count matches between `context` and `expected` in the best window containing the seed."""

    def max_window_matches(matches: Column) -> Column:
        last_start = size(matches) - window + 1
        starts = sequence(
            greatest(last_start - window + col("span").cast("int"), lit(1)), last_start
        )
        counts = transform(
            starts, lambda start: size(array_compact(F.slice(matches, start, window)))
        )
        return array_max(counts)

    return let(
        zip_with("context", "expected", lambda a, b: when(a == b, a)),
        max_window_matches,
    )


class _SeedExtractor(NamedTuple):
    """Extracts `SEEDS` rows from texts, each with its join key in `probe`.

    Every seed is its own probe. Seeds in the Bloom filter `frequent` also get one probe per
    secondary key. N-grams with the `lengths` of short items are seeds too. The Bloom filter `wanted`
    prunes document probes. If it is None, the texts are treated as benchmark items, and a short
    item yields a single seed for its full text.
    """

    family: SeedFamily
    lengths: Sequence[int]
    frequent: np.ndarray | None = None
    wanted: np.ndarray | None = None

    def sow(self, texts: DataFrame) -> DataFrame:
        """Explode `texts` into one row per probe, replacing `text` with the `SEEDS` columns."""
        completions = [
            self.family.completions(offsets) for offsets in self.family.picks()
        ]
        passthrough_cols = texts.drop("text").columns

        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                words = split_words(batch["text"])
                for span, starts, seeds, probes in self._probes(words, completions):
                    for chunk in self._passing(probes, self.wanted):
                        source_rows = batch.select(passthrough_cols).take(
                            words.text[starts[chunk]]
                        )
                        keys = {
                            "probe": probes[chunk].view(int),
                            "seed": seeds[chunk].view(int),
                        }
                        columns = keys | self._describe(words, starts[chunk], span)
                        yield pa.record_batch(
                            dict(zip(passthrough_cols, source_rows.columns)) | columns
                        )

        return texts.mapInArrow(
            extract_seeds, f"{texts.drop('text').schema.toNullable().toDDL()}, {SEEDS}"
        )

    def _probes(self, words: Words, completions: list[np.ndarray]) -> Iterator[tuple]:
        """Yield `(span, start word indices, seeds, probes)` for each short length and each mask."""
        word_counts = words.per_text()
        for length in self.lengths:
            starts, seeds = words.grams(range(length))
            selected = (
                word_counts[words.text[starts]] == length
                if self.wanted is None
                else slice(None)
            )
            yield length, starts[selected], (
                ngram_hashes := mix64(seeds[selected])
            ), ngram_hashes

        for offsets, combos in zip(self.family.picks(), completions):
            starts, seeds = words.grams(offsets)
            if self.wanted is None:
                selected = word_counts[words.text[starts]] >= self.family.needed
                starts, seeds = starts[selected], seeds[selected]
            yield offsets[-1] + 1, starts, seeds, seeds

            multipliers = combos * (mix64(np.arange(combos.shape[1])) | 1)
            for chunk in (
                () if self.frequent is None else self._passing(seeds, self.frequent)
            ):
                context, out_of_bounds = self._context(words, starts[chunk])
                seed_idx, combo_idx = np.nonzero(~(out_of_bounds @ combos.T))
                probes = seeds[chunk[seed_idx]] + mix64(
                    (context @ multipliers.T)[seed_idx, combo_idx]
                )
                yield offsets[-1] + 1, starts[chunk[seed_idx]], seeds[
                    chunk[seed_idx]
                ], probes

    @staticmethod
    def _passing(
        hashes: np.ndarray, bloom_filter: np.ndarray | None
    ) -> list[np.ndarray]:
        indices = (
            np.arange(len(hashes))
            if bloom_filter is None
            else probe_bloom_filter(hashes, bloom_filter)
        )
        return [
            indices[i : i + SEEDS_PER_BATCH]
            for i in range(0, len(indices), SEEDS_PER_BATCH)
        ]

    def _context(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes around each seed and a mask of the positions outside its text."""
        text_idx = words.text[starts]
        bounds = sizes_to_offsets(words.per_text())
        positions = starts[:, None] + self.family.around()
        out_of_bounds = (positions < bounds[text_idx, None]) | (
            positions >= bounds[text_idx + 1, None]
        )
        return words.hashes.take(positions, mode="clip"), out_of_bounds

    def _describe(self, words: Words, starts: np.ndarray, span: int) -> dict:
        """Build the seeds' position and context columns. Context outside the text is null."""
        text_idx = words.text[starts]
        bounds = sizes_to_offsets(words.per_text())
        context, out_of_bounds = self._context(words, starts)
        values = pa.array(context.astype(np.int32).ravel(), mask=out_of_bounds.ravel())
        return {
            "word": starts - bounds[text_idx],
            "span": np.full(len(starts), span),
            "start": words.starts[starts],
            "end": words.ends[starts + span - 1],
            "n_words": np.diff(bounds)[text_idx],
            "context": to_list_array(values, np.full(len(starts), context.shape[1])),
        }
