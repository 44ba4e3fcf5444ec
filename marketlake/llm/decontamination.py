"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item and a long document that contains it have very low Jaccard similarity, so fixed-length
signatures cannot match them. As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size,
here by powers of two. The minimum overlap that counts as a leak determines what fraction of a set
must be shared in each partition, which in turn determines the required signature length.

A signature consists of a set's smallest shingle hashes (bottom-k MinHash). Sets whose signatures
share a value become candidate pairs, and their exact containment is computed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import (
    with_pushdown_barrier,
    document_key,
    pack_input_row,
    let,
    text_or_empty,
    with_results,
)
from marketlake.llm.shuffles import stored
from marketlake.llm.text_statistics import window_hashes
from marketlake.operators.joins import SaltedRows, lookup_join, disable_broadcast

# Maximum index size to broadcast, at 24 bytes per row. Larger indexes use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

_N_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """Match items to documents that contain at least `threshold` of the item's distinct shingles.

    A document also matches if it contains `enough_shingles` of them, contiguous or not, regardless
    of item length. With the defaults, this detects a quoted passage of eight words.

    A shingle is `shingle_words` consecutive lowercased alphanumeric tokens, so matching ignores
    case and punctuation. An item with fewer words matches wherever they all appear consecutively,
    and an item with no words never matches. The false negative probability at either threshold is
    at most `miss_probability`.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss_probability: float = 1e-6
    enough_shingles: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if self.enough_shingles < 1:
            raise ValueError("A leak must take at least one shingle")

    def leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return each matching (`doc_id`, `item_id`) pair with its exact `containment`."""
        return self._matches(docs, items).select("doc_id", "item_id", "containment")

    def report(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` matched and maximum `containment` per row.

        `items` must have `item_id` and `text` columns. Null texts are treated as empty, and long
        texts are not truncated. Null and duplicate ids get no special handling; duplicate items
        count once. If `items` is empty, all documents are clean, with containment 0. Other columns
        are ignored.
        """
        doc_matches = self._matches(docs, items).groupBy("doc")
        doc_matches = doc_matches.agg(
            F.count("*").alias("n_items"), F.max("containment").alias("containment")
        )
        return (
            docs.select("doc_id", document_key())
            .join(disable_broadcast(doc_matches), "doc", "left")
            .fillna({"n_items": 0, "containment": 0.0})
            .withColumn("contaminated", F.col("n_items") > 0)
            .select("doc_id", "contaminated", "n_items", "containment")
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows that `report` marks as clean, preserving all columns."""
        contaminated_keys = disable_broadcast(
            self._matches(docs, items).select("doc").distinct()
        )
        return with_results(
            docs.select(pack_input_row(), document_key()).join(
                contaminated_keys, "doc", "anti"
            )
        )

    def _matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        texts = docs.select(document_key(), "doc_id", text_or_empty().alias("text"))
        items = items.select("item_id", text_or_empty().alias("text")).distinct()
        items = stored(
            self._item_sets(items.withColumn("item", F.xxhash64("item_id", "text")))
        )
        widths, min_item_size = items.agg(
            F.collect_set("width"), F.min(F.size("shingles"))
        ).first()
        widths = sorted(widths) or [self.shingle_words]
        candidates = stored(
            self._candidates(
                _build_shingle_sets(texts, widths), items, min_item_size or 1
            )
        )

        candidate_docs = texts.join(
            disable_broadcast(candidates.select("doc").distinct()), "doc", "semi"
        )
        items = items.withColumnRenamed("shingles", "item_shingles")
        pairs = lookup_join(candidates, items, ["item"], spread_by="doc")
        n_common = F.size(F.array_intersect("shingles", "item_shingles"))
        has_enough_shingles = F.col("n_common") >= self.enough_shingles
        return stored(
            pairs.join(
                disable_broadcast(stored(_build_shingle_sets(candidate_docs, widths))),
                "doc",
            )
            .withColumn("n_common", with_pushdown_barrier(n_common))
            .withColumn("containment", F.col("n_common") / F.size("item_shingles"))
            .filter(has_enough_shingles | (F.col("containment") >= self.threshold))
            .select("doc", "doc_id", "item", "item_id", "containment")
            .distinct()
        )

    def _item_sets(self, items: DataFrame) -> DataFrame:
        """Compute each item's distinct `shingles` and their `width`, dropping items with no words."""
        words, width = F.col("words"), F.col("width")
        windows = F.array_distinct(window_hashes(words, self.shingle_words))
        # xxhash64 hashes array elements in order, so a short item hashes the same as an equal window.
        shingles = F.when(
            width < self.shingle_words, F.array(F.xxhash64(words))
        ).otherwise(windows)
        return (
            items.withColumn("words", with_pushdown_barrier(_words()))
            .withColumn("width", F.least(F.size(words), F.lit(self.shingle_words)))
            .filter(width > 0)
            .select("item", "item_id", width, shingles.alias("shingles"))
        )

    def _candidates(
        self, docs: DataFrame, items: DataFrame, min_item_size: int
    ) -> DataFrame:
        """Return the (`doc`, `item`) pairs whose signatures share at least one value."""
        index = stored(
            items.select("item", self._signature(lambda upper_bound: upper_bound // 2))
        )
        probes = docs.select("doc", self._signature(lambda _: min_item_size))
        if index.count() <= MAX_BROADCAST_ROWS:
            hits = probes.join(F.broadcast(index), "minhash")
        else:
            hits = SaltedRows(stored(probes), ["minhash"], spread_by="doc").join(index)
        return hits.select("doc", "item").distinct()

    def _signature(self, get_min_item_size: Callable[[int], int]) -> Column:
        """Explode the bottom-k signature of `shingles` into one row per `minhash`.

        `get_min_item_size` maps a size partition's upper bound to the smallest relevant item size.
        """

        def get_min_overlap(upper_bound: int) -> int:
            return min(
                int(self.threshold * get_min_item_size(upper_bound)),
                self.enough_shingles,
            )

        lengths = [
            signature_length(
                upper_bound, get_min_overlap(upper_bound), self.miss_probability / 2
            )
            for upper_bound in (
                min(2**partition, 2**31 - 1) for partition in range(_N_PARTITIONS)
            )
        ]
        partition = F.length(F.bin(F.size("shingles") - 1))
        bottom_k = F.slice(F.sort_array("shingles"), 1, F.lit(lengths)[partition])
        return F.explode(bottom_k).alias("minhash")


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingle_sets(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace `text` with its distinct hashed `shingles` for all `widths`, dropping empty sets."""

    def hash_shingles(words: Column) -> Column:
        return F.array_distinct(
            F.concat(*(window_hashes(words, width) for width in widths))
        )

    shingle_sets = texts.withColumn(
        "shingles", with_pushdown_barrier(let(_words(), hash_shingles))
    )
    return shingle_sets.drop("text").filter(F.size("shingles") > 0)


def signature_length(set_size: int, n_common: int, miss_probability: float) -> int:
    """Return the bottom-k signature length needed to include one of `n_common` shared elements.

    Such a signature includes the smallest shared hash, which is the same for both sets.
    """
    n_common = max(n_common, 1)
    if n_common >= set_size:
        return 1
    worst_case_bound = set_size - n_common + 1
    high_overlap_bound = math.log(miss_probability) / math.log1p(-n_common / set_size)
    low_overlap_bound = set_size * (1 - miss_probability ** (1 / n_common))
    return math.ceil(min(worst_case_bound, high_overlap_bound, low_overlap_bound))
