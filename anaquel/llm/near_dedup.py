"""Near-duplicate document detection using Jaccard similarity of word shingles."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from anaquel.functions.graphs import connected_components
from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from anaquel.llm.documents import row_key, join_findings
from anaquel.llm.linking import MatcherFactory, MatchPredicate, link_within_groups
from anaquel.llm.prefix_filter import group_by_rare_elements
from anaquel.llm.set_sketch import (
    REGISTER_TYPE,
    estimate_similarity,
    build_shingle_sets,
    build_sketches,
)
from anaquel.llm.texts import as_struct, iter_chunks, map_texts
from anaquel.session import Materializer, scratch_tables, write_out

_TEXT_BYTES_PER_WEIGHT = 4_096
_ESTIMATE_BATCH_SIZE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and locality-sensitive hashing (LSH) settings.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.
    With the default bands, the false negative probability is 3 in a million for a pair at exactly
    80% similarity, and 7 in a billion for a pair at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """Minimum estimate to verify: five standard errors (at least 0.05) below the threshold."""
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / self.registers)
        return threshold - max(5 * std_error, 0.05)


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``key`` and ``n_rows`` for each
    document. ``component_id`` is the smallest id in the component, and only that document is kept.

    1. Collapse documents with identical shingle sets into one canonical node.
    2. Select as candidates the nodes whose SetSketches match on a full band of registers.
    3. Group candidates whose estimated similarity is high enough.
    4. Shuffle the texts by group and verify matches on the full shingle sets. Large groups that
       share little more than a template are first split by their rare shingles.

    The similarity threshold is inclusive. Null texts and texts without words never match.
    Rows sharing an id count as one document with ``n_rows`` rows; if their texts differ, the one
    with the greatest ``key`` is used. Rows with a null id are kept, with a null component.
    Empty input returns an empty result. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sketched = docs.select(
            "doc_id", *alias_columns(key=row_key(), sketch=_sketch_column(config))
        )
        rows = materialize(sketched.select("doc_id", "key", "sketch.*"))
        unique_docs = materialize(_with_canonical_node(rows))
        nodes = unique_docs.filter(
            (col("node") == col("doc_id")) & (col("n_shingles") > 0)
        )
        nodes = nodes.select("doc_id", "key", "node", "n_shingles")
        sketches = materialize(
            rows.drop("n_shingles")
            .join(nodes, ["doc_id", "key"])
            .dropDuplicates(["doc_id", "key"])
            .select("node", "n_shingles", "registers")
        )
        groups = _find_candidate_groups(sketches, config, materialize)
        components = _verified_components(
            docs, nodes.join(groups, "node"), config, materialize
        )
        component = coalesce("component", "node")
        labeled_docs = lookup_join(unique_docs, components, "node").select(
            *("doc_id", "n_shingles"),
            *alias_columns(component_id=component, kept=component == col("doc_id")),
            *("key", "n_rows"),
        )
        null_id_docs = rows.filter(isnull("doc_id")).select(
            "doc_id", "n_shingles", "key", *alias_columns(kept=lit(True), n_rows=lit(1))
        )
        return write_out(union_by_name([labeled_docs, null_id_docs]))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group from ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, config)
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = groups.filter(~col("kept") | has_duplicate_id).select("doc_id")
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    duplicate_ids = groups.filter(col("kept") & has_duplicate_id).select(
        "doc_id", "key"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    deduplicated = join_findings(docs, duplicate_ids, "inner").dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _sketch_column(config: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.LargeStringArray) -> pa.StructArray:
        sets = build_shingle_sets(texts, config.shingle_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return as_struct(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array(digests),
            registers=pa.array(
                [row.tobytes() for row in build_sketches(sets, config.registers)]
            ),
        )

    return map_texts(
        lambda: sketch_batch, "n_shingles long, digest binary, registers binary"
    )


def _shingles_column(config: SimilarityConfig) -> Column:
    def shingle_batch(texts: pa.LargeStringArray) -> pa.ListArray:
        sets = build_shingle_sets(texts, config.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    return map_texts(lambda: shingle_batch, "array<long>")


def _with_canonical_node(rows: DataFrame) -> DataFrame:
    """Deduplicate by id and set ``node`` to the smallest id with the same shingle set."""
    max_key_row = F.max(struct("key", "n_shingles", "digest"))
    unique_docs = (
        filter_not_null(rows, "doc_id")
        .groupBy("doc_id")
        .agg(*alias_columns(chosen=max_key_row, n_rows=count("*")))
        .select("doc_id", "n_rows", "chosen.*")
    )
    canonical_nodes = (
        unique_docs.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(*alias_columns(node=F.min("doc_id"), copies=count("*")))
        .filter(col("copies") > 1)
    )
    return lookup_join(unique_docs, canonical_nodes, "digest").select(
        "doc_id",
        "key",
        "n_rows",
        "n_shingles",
        coalesce("node", "doc_id").alias("node"),
    )


def _find_candidate_groups(
    sketches: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that is estimated to be similar to another.

    Near duplicates collide in many bands, so buckets with the same smallest node are merged to
    avoid repeated comparisons. A large bucket that the estimates do not connect into one cluster
    is left intact, since estimating all its pairs would cost more than verifying it.
    """

    def link_all_members(unresolved: DataFrame) -> DataFrame:
        non_roots = unresolved.filter(col("node") != col("group"))
        return non_roots.select("node", col("group").alias("linked"))

    band_bytes = config.band_registers * REGISTER_TYPE.itemsize
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = sketches.withColumn(
        "band", explode(lit(list(range(config.bands))))
    ).select("node", xxhash64("band", band_values).alias("bucket"))
    collisions = (
        banded.groupBy("bucket")
        .agg(*alias_columns(group=F.min("node"), size=count("*")))
        .filter(col("size") > 1)
    )
    candidates = (
        lookup_join(banded, collisions, "bucket", "inner")
        .select("group", "node")
        .distinct()
    )
    members = materialize(
        candidates.join(sketches, "node").withColumn("weight", lit(1))
    )
    edges = link_within_groups(
        members, _sketch_matcher(config), materialize, link_all_members
    )
    return connected_components(edges, "node", "linked").withColumnRenamed(
        "component", "group"
    )


def _verified_components(
    docs: DataFrame,
    candidate_groups: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    matcher_factory = _exact_matcher(config)

    def split_and_link(unresolved: DataFrame) -> DataFrame:
        sets = materialize(
            unresolved.select("node", _shingles_column(config).alias("elements"))
        )
        subgroups = group_by_rare_elements(sets, config.percent, materialize)
        return link_within_groups(
            materialize(unresolved.drop("group").join(subgroups, "node")),
            matcher_factory,
            materialize,
        )

    weight = ceil(octet_length("doc.text") / _TEXT_BYTES_PER_WEIGHT)
    members = materialize(
        join_findings(docs.select("doc_id", "text"), candidate_groups, "inner")
        .select("group", "node", "n_shingles", "doc.text", weight.alias("weight"))
        .dropDuplicates(["node"])
    )
    edges = link_within_groups(members, matcher_factory, materialize, split_and_link)
    return connected_components(edges, "node", "linked")


def _sketch_matcher(config: SimilarityConfig) -> MatcherFactory:
    hash_multipliers = np.cumprod(np.full(config.band_registers, GOLDEN_GAMMA))

    def build_matcher(batch: pa.RecordBatch) -> MatchPredicate:
        sizes = batch["n_shingles"].to_numpy()
        register_bytes = b"".join(batch["registers"].to_pylist())
        registers = np.frombuffer(register_bytes, REGISTER_TYPE).reshape(len(batch), -1)
        bands = registers.reshape(len(batch), config.bands, -1) @ hash_multipliers

        def match_targets(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
            matched = np.zeros(len(targets), bool)
            for start in range(0, len(sources), _ESTIMATE_BATCH_SIZE):
                chunk = sources[start : start + _ESTIMATE_BATCH_SIZE]
                unmatched = np.flatnonzero(~matched)
                source, target = (
                    (bands[chunk, None] == bands[targets[unmatched]])
                    .any(axis=2)
                    .nonzero()
                )
                a, b = chunk[source], targets[unmatched[target]]
                estimates = estimate_similarity(
                    registers[a], registers[b], sizes[a], sizes[b]
                )
                matched[unmatched[target[estimates >= config.least_estimate]]] = True
            return matched

        return match_targets

    return build_matcher


def _exact_matcher(config: SimilarityConfig) -> MatcherFactory:
    def build_matcher(batch: pa.RecordBatch) -> MatchPredicate:
        n_words = config.shingle_words
        sets = [
            shingles
            for chunk in iter_chunks(batch["text"])
            for shingles in build_shingle_sets(chunk, n_words)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = sizes_to_offsets(sizes)
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)

        def match_targets(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
            matched = np.zeros(len(targets), bool)
            for source in sources:
                in_source = np.zeros(len(vocabulary), bool)
                in_source[shingle_ids[offsets[source] : offsets[source + 1]]] = True
                overlap = np.add.reduceat(
                    in_source[shingle_ids], offsets[:-1], dtype=np.int64
                )[targets]
                union = sizes[source] + sizes[targets] - overlap
                matched |= 100 * overlap >= config.percent * union
                if matched.all():
                    break
            return matched

        return match_targets

    return build_matcher
