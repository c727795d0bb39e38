"""Cluster near duplicates using HyperMinHash for candidate generation and full shingle sets for verification.

1. Sketch every text. Texts with identical shingle sets are deduplicated to a single *representative*.
2. Hash bands of the representatives' registers into LSH buckets. Those that share no bucket need no further work.
3. Assign each remaining document to an *anchor* (the ``home`` column): the most central document in its buckets. An
   anchor's documents are split into blocks of bounded size, and each task links one block and its anchor. This
   connects any number of copies in linear time.
4. A bucket that still spans several components and blocks is *unresolved*. Prune its documents that have too many
   unshared shingles to be linked, which rules out texts that only share a passage, and heavily edited copies.
5. Link the buckets that remain unresolved with ``exact_links``, using a few weighted features in place of each text.
   As a result, no bucket is capped and no text is shuffled once per candidate pair.

Each task estimates similarity from the registers, verifies only the likely pairs, and emits a spanning forest
rather than all pairs. The texts for step 3 are fetched by broadcasting their ids or, if there are too many, with a
single shuffle of the corpus. Every step is materialized to shared storage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.numeric import (
    null_to_zero,
    all_not_null,
    total,
    has_variation,
)
from fleetplace.llm.batches import to_list_array, sizes_to_offsets, iter_text_blocks
from fleetplace.llm.components import connected_components
from fleetplace.llm.exact_links import is_similar, link_groups
from fleetplace.llm.expressions import with_struct_fields
from fleetplace.llm.hyperminhash import REGISTER_DTYPE, Sketcher
from fleetplace.operators.skew import Salting, lookup_join
from fleetplace.runtime import materialize, releases_scratch, spread

# Number of features that count as one document when sizing a block.
_FEATURES_PER_DOCUMENT = 128


@dataclass(frozen=True)
class LinkingConfig:
    """Similarity threshold and per-task size limits for linking documents.

    ``similarity`` is the minimum Jaccard similarity for a link. For a pair exactly at the threshold, LSH banding and
    the similarity estimate each have a false negative rate of at most ``miss_rate``; the rate is far lower for more
    similar pairs. A block holds about ``block_documents`` documents or ``block_bytes`` bytes of text, whichever is less.
    """

    similarity: float = 0.8
    miss_rate: float = 1e-5
    sketcher: Sketcher = Sketcher()
    block_documents: int = 512
    block_bytes: int = 2**22

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a ratio of small integers."""
        return Fraction(self.similarity).limit_denominator(10**6)


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame, linking: LinkingConfig = LinkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows with a null id, a
    null text or no words are never linked and always kept. Each id must identify a single text, and its duplicate rows
    get the same result. Long texts are not truncated. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(sketch_documents(texts, linking.sketcher).drop("text"))
    representatives = materialize(
        sketches.filter(all_not_null("doc_id") & (F.col("n_shingles") > 0))
        .groupBy("fingerprint", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    duplicate_groups = materialize(
        representatives.join(
            _find_duplicate_components(texts, representatives, linking),
            "doc_id",
            "left",
        )
        .filter(all_not_null("component") | (F.col("copies") > 1))
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.when(all_not_null("doc_id"), F.coalesce("component", "doc_id"))
    return lookup_join(
        sketches.drop("registers"), duplicate_groups, "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, linking: LinkingConfig = LinkingConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all columns and one row per non-null id."""
    groups = near_duplicate_groups(docs, linking).filter(all_not_null("doc_id"))
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("count")
    )
    duplicates = materialize(id_stats.filter(~F.col("kept") | (F.col("count") > 1)))
    deduped = lookup_join(docs, duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.unionByName(
            lookup_join(docs, repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped.to(docs.schema)


def sketch_documents(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add each text's ``n_shingles``, a 128-bit ``fingerprint`` of its shingle set, and its ``registers``."""

    @F.arrow_udf("n_shingles bigint, fingerprint binary, registers binary")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in map(sketcher.shingle_sets, iter_text_blocks(batches)):
            fields = {
                "n_shingles": pa.array(
                    [len(shingles) for shingles in shingle_sets], pa.int64()
                ),
                "fingerprint": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ]
                ),
                "registers": pa.array(
                    [row.tobytes() for row in sketcher.registers(shingle_sets)]
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(docs, compute_sketches("text"))


def _find_duplicate_components(
    texts: DataFrame, representatives: DataFrame, linking: LinkingConfig
) -> DataFrame:
    members, salting = _find_bucket_members(representatives, linking)
    anchors = _assign_anchor_documents(members, salting)
    sketches = lookup_join(
        representatives.select("doc_id", "n_shingles", "registers"), anchors, "doc_id"
    )
    candidates = materialize(
        lookup_join(texts, anchors.select("doc_id"), "doc_id")
        .dropDuplicates(["doc_id"])
        .join(sketches, "doc_id")
        .withColumn("n_bytes", F.octet_length("text"))
    )
    blocks = _assign_blocks(
        candidates.select("doc_id", "home", "n_bytes", "n_shingles"), linking
    )
    task_docs = blocks.select(
        F.col("block").alias("task"),
        F.explode(F.array("doc_id", "home")).alias("doc_id"),
    ).distinct()
    components = connected_components(
        _find_verified_links(
            task_docs.withColumn("component", F.col("doc_id")), candidates, linking
        )
    )

    labelled_docs = blocks.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    unresolved = _filter_unresolved_buckets(
        members.select("bucket", "doc_id").join(labelled_docs, "doc_id"), salting
    )
    if unresolved.isEmpty():
        return components
    unshared_counts = _count_unshared_shingles(
        _explode_shingles(candidates, unresolved, linking.sketcher)
    )
    # Upper bound on similarity: the best possible match contains all of the document's shared shingles, and its size
    # is the greater of that count and the smallest set size in the bucket.
    n_unshared = null_to_zero("unshared")
    max_overlap = F.col("n_shingles") - n_unshared
    linkable = unresolved.join(unshared_counts, "doc_id", "left").filter(
        is_similar(
            max_overlap,
            n_unshared + F.greatest(max_overlap, F.col("least_shingles")),
            linking.ratio,
        )
    )
    remaining = _filter_unresolved_buckets(
        linkable.drop("least_shingles", "least_component"), salting
    )
    if remaining.isEmpty():
        return components
    # The many buckets of a cluster mostly share the same minimum component, so grouping by it merges them.
    groups = remaining.select(
        F.col("least_component").alias("group"), "doc_id", "component", "n_shingles"
    ).distinct()
    shingles = _explode_shingles(candidates, remaining, linking.sketcher)
    links = link_groups(
        groups,
        shingles,
        linking.ratio,
        _FEATURES_PER_DOCUMENT * linking.block_documents,
    )
    return connected_components(components.union(links))


def _find_bucket_members(
    representatives: DataFrame, linking: LinkingConfig
) -> tuple[DataFrame, Salting]:
    """Return the members of each shared LSH bucket, and the salting for bucket joins, which may be heavily skewed.

    A document's ``centrality`` is the total size of its buckets.
    """
    width = linking.sketcher.band_width(linking.similarity, linking.miss_rate)
    band_index = F.explode(
        F.sequence(F.lit(0), F.lit(linking.sketcher.buckets // width - 1))
    ).alias("band")
    band = F.substring(
        "registers",
        F.col("band") * width * REGISTER_DTYPE.itemsize + 1,
        width * REGISTER_DTYPE.itemsize,
    )
    bands = representatives.select("doc_id", "registers", band_index).select(
        F.xxhash64("band", band).alias("bucket"), "doc_id"
    )
    shared_buckets = materialize(
        bands.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    salting = Salting.for_counts(
        shared_buckets,
        shared_buckets.agg(total("count")).first()[0],
        linking.block_documents // 4,
    )
    members = salting.join(bands, shared_buckets, ["bucket"], "inner").select(
        "bucket", "doc_id", centrality
    )
    return materialize(members), salting


def _assign_anchor_documents(members: DataFrame, salting: Salting) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("centre")
    )
    by_document = salting.join(members, centres, ["bucket"]).groupBy(
        "doc_id", "centrality"
    )
    return materialize(by_document.agg(F.max("centre")["doc_id"].alias("home")))


def _assign_blocks(candidates: DataFrame, linking: LinkingConfig) -> DataFrame:
    """Add a ``block`` id that groups rows by anchor, splitting large groups across several blocks."""
    effective_bytes = F.greatest(
        "n_bytes", F.lit(linking.block_bytes // linking.block_documents)
    )
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum(effective_bytes) / linking.block_bytes).alias("parts")
    )
    large_groups = materialize(block_counts.filter(F.col("parts") > 1))
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    return lookup_join(candidates, large_groups, "home", "left").select(
        *candidates.columns, block.alias("block")
    )


def _filter_unresolved_buckets(members: DataFrame, salting: Salting) -> DataFrame:
    """Keep members of buckets spanning several components and blocks, adding the bucket's minimum size and component."""
    members = materialize(members)
    min_aggs = F.min("n_shingles").alias("least_shingles"), F.min("component").alias(
        "least_component"
    )
    buckets = members.groupBy("bucket").agg(
        (has_variation("component") & has_variation("block")).alias("is_open"),
        *min_aggs
    )
    return materialize(
        salting.join(
            members, buckets.filter("is_open").drop("is_open"), ["bucket"], "inner"
        )
    )


def _explode_shingles(
    candidates: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return one row per ``shingle`` of each member document, with the document's id and component."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in map(sketcher.shingle_sets, iter_text_blocks(batches)):
            yield to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                [len(shingles) for shingles in shingle_sets],
            )

    documents = members.select("doc_id", "component").distinct()
    texts = spread(
        documents.join(candidates.select("doc_id", "text"), "doc_id"), "doc_id"
    )
    return texts.select(
        *documents.columns, F.explode_outer(compute_shingles("text")).alias("shingle")
    )


def _count_unshared_shingles(shingles: DataFrame) -> DataFrame:
    """Count the shingles unique to each document in the input, omitting documents that have none."""
    return (
        shingles.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"), has_variation("doc_id").alias("is_shared")
        )
        .filter(~F.col("is_shared"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )


def _find_verified_links(
    task_docs: DataFrame, candidates: DataFrame, linking: LinkingConfig
) -> DataFrame:
    """Return a spanning forest that connects the verified near duplicates within each task."""
    min_estimate = linking.sketcher.least_estimate(
        linking.similarity, linking.miss_rate
    )

    def link_documents(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
        initial = rows["component"].to_numpy()
        merged = _merge_components(rows, linking, min_estimate)
        return pa.table(
            {
                "doc_id": initial[initial != merged],
                "component": merged[initial != merged],
            }
        )

    task_rows = task_docs.join(candidates.drop("home", "n_bytes"), "doc_id")
    return (
        spread(task_rows, "task")
        .groupBy("task")
        .applyInArrow(link_documents, "doc_id bigint, component bigint")
    )


def _merge_components(
    rows: pa.Table, linking: LinkingConfig, min_estimate: float
) -> np.ndarray:
    """Return each row's component after merging linked rows under the smallest id. Skip pairs already connected."""
    components = rows["component"].to_numpy().copy()
    sizes = rows["n_shingles"].to_numpy()
    registers = np.frombuffer(
        b"".join(rows["registers"].to_numpy()), REGISTER_DTYPE
    ).reshape(len(rows), -1)
    shingle_sets, threshold = None, linking.ratio
    for row in range(len(rows) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        estimates = linking.sketcher.estimate(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= min_estimate]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or _ShingleSets(
            linking.sketcher.shingle_sets(rows["text"].combine_chunks())
        )
        linked = components[
            [
                row,
                *candidates[
                    is_similar(*shingle_sets.overlaps(row, candidates), threshold)
                ],
            ]
        ]
        components[np.isin(components, linked)] = linked.min()
    return components


class _ShingleSets:
    """The full shingle sets of one task, encoded as dense ids so that intersections are boolean mask lookups."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, dense_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(dense_ids, sizes_to_offsets(self._sizes)[1:-1])
        self._mask = np.zeros(len(vocabulary), bool)

    def overlaps(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between the set at ``row`` and each candidate set."""
        self._mask[self._sets[row]] = True
        hits = self._mask[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._mask[self._sets[row]] = False
        intersection_sizes = np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            intersection_sizes,
            self._sizes[row] + self._sizes[candidates] - intersection_sizes,
        )
