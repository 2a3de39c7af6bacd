"""Near-duplicate detection: MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

An LSH bucket may hold a large part of the corpus, so its pairs are never enumerated. Identical texts are
deduplicated first. The distinct texts are partitioned into blocks of bounded size, and each task compares two
blocks and emits fewer links than they have texts.

The first pass compares each block only with itself and one hub block per bucket, which connects a large cluster of
near-duplicates in linear time. Next, texts with too many unique shingles to match any other are pruned, such as
pages generated from one template. The second pass compares the remaining blocks that share a bucket but are still
in different components, so every candidate link that could merge two components is checked. Only then are the
groups joined back to the documents, without shuffling the duplicates of very frequent texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import iter_slices
from panelspark.llm.corpus import with_row_key, sanitize_text
from panelspark.llm.minhash import MinHash, Shingles
from panelspark.operators.components import connected_components
from panelspark.operators.skew import Groups
from panelspark.sinks.scratch import materialize, scratch_scope

BLOCK_TEXTS = 512
# A text takes up 1 + n_shingles / _SHINGLES_PER_SLOT slots in a block.
_SHINGLES_PER_SLOT = 256


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Group near-duplicates and return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    A group is a connected component of similar texts. Its first document is marked `kept` and provides the
    `component_id`. A text that is null, empty or has no words forms its own group. Identical rows are duplicates,
    and only one is kept. Null ids sort last, so `component_id` is null only if no member has an id. Other columns
    are ignored.
    """
    return _find_duplicate_groups(
        with_row_key(docs.select("doc_id", "text")), minhash, block_texts
    ).drop("row")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return the row that `near_duplicate_groups` keeps from each group, with all its columns."""
    keyed_docs = with_row_key(docs)
    duplicates = (
        _find_duplicate_groups(keyed_docs, minhash, block_texts)
        .filter("NOT kept")
        .select("row")
    )
    return keyed_docs.join(duplicates, "row", "left_anti").select("doc.*")


def _find_duplicate_groups(
    keyed_docs: DataFrame, minhash: MinHash, block_texts: int
) -> DataFrame:
    texts = keyed_docs.select(
        F.col("row").alias("node"),
        "doc.doc_id",
        sanitize_text("doc.text").alias("text"),
    )
    with scratch_scope(keyed_docs.sparkSession) as keep:
        sketched = texts.withColumns(
            {"digest": F.unhex(F.sha2("text", 256)), "sketch": minhash.sketch("text")}
        )
        sketches = materialize(sketched.select("node", "doc_id", "digest", "sketch.*"))
        representatives = _find_group_representatives(
            materialize(_deduplicate_texts(sketches)), texts, minhash, block_texts
        )
        documents = sketches.drop("buckets")
        joined = Groups.measure(documents, ["digest"]).join(
            documents, representatives, "left"
        )
        return keep(
            joined.selectExpr(
                "node AS row",
                "doc_id",
                "n_shingles",
                "if(first IS NULL, doc_id, first.doc_id) AS component_id",
                "first IS NULL OR first.node = node AS kept",
            )
        )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return the first document's sketch and the number of `copies` for each distinct text that contains words."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min_by("doc_id", "node").alias("doc_id"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("n_shingles", "buckets")],
        )
    )


def _find_group_representatives(
    deduped: DataFrame, texts: DataFrame, minhash: MinHash, block_texts: int
) -> DataFrame:
    """Map the `digest` of each text that has an exact or near duplicate to the `first` document of its group."""
    members = _shared_buckets(deduped)
    if members.isEmpty():
        return deduped.filter("copies > 1").select(
            "digest", F.struct("node", "doc_id").alias("first")
        )
    components = _components(
        _CandidateVerifier(members, texts, minhash, block_texts).links()
    )
    duplicates = (
        deduped.drop("buckets")
        .join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    grouped = materialize(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )
    representatives = _with_totals(
        grouped, "component", first=F.min(F.struct("node", "doc_id"))
    )
    return materialize(representatives.select("digest", "first"))


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-text buckets, with the bucket's minimum node (`least`) and set size (`smallest`)."""
    entries = sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    aggregates = {
        "least": F.min("node"),
        "smallest": F.min("n_shingles"),
        "members": F.count("*"),
    }
    annotated = Groups.measure(entries, ["bucket"]).annotate(entries, **aggregates)
    return materialize(annotated.filter("members > 1").drop("members"))


class _CandidateVerifier:
    """Verifies candidate texts that share an LSH bucket by exact Jaccard similarity."""

    def __init__(
        self, members: DataFrame, texts: DataFrame, minhash: MinHash, block_texts: int
    ) -> None:
        self.members = members
        self.minhash = minhash
        self.block_texts = block_texts
        # Near-duplicates usually have the same minimum node across their buckets, so use it as the blocking key.
        blocking_key = F.min("least").alias("family")
        nodes = members.groupBy("node", "n_shingles").agg(
            blocking_key, F.min("smallest").alias("smallest")
        )
        with_slots = nodes.withColumn(
            "room", 1 + F.col("n_shingles") / _SHINGLES_PER_SLOT
        )
        self.candidates = materialize(
            with_slots.join(texts.select("node", "text"), "node")
        )

    def links(self) -> DataFrame:
        """Return enough (`source`, `target`) links to connect every pair of similar texts that share a bucket."""
        blocks = self._blocks(self.candidates.select("node", "family", "room"))
        bucket_blocks = materialize(
            self.members.join(blocks, "node").groupBy("bucket", "block").count()
        )
        aggregates = [
            F.min("block").alias("hub"),
            F.count("*").alias("blocks"),
            F.sum("count").alias("members"),
        ]
        bucket_stats = materialize(bucket_blocks.groupBy("bucket").agg(*aggregates))
        hub_pairs = bucket_blocks.join(
            bucket_stats.filter("blocks > 1"), "bucket"
        ).select("hub", "block")
        links = self._compare(blocks, hub_pairs.union(blocks.select("block", "block")))

        # Buckets that span at most two blocks have already been fully compared.
        wide_buckets = bucket_stats.filter("blocks > 2").select("bucket", "members")
        (max_bucket_size,) = wide_buckets.agg(F.max("members")).first()
        if max_bucket_size is None:
            return links
        nodes = self.candidates.join(
            blocks.join(bucket_blocks.join(wide_buckets, "bucket"), "block", "semi"),
            "node",
            "semi",
        )
        if max_bucket_size > self.block_texts:
            nodes = _filter_by_similarity_bound(nodes, self.minhash)
        return links.union(self._links_between_groups(nodes, wide_buckets, links))

    def _links_between_groups(
        self, nodes: DataFrame, buckets: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Find links between nodes that share one of the `buckets` but are not yet connected.

        A component large enough to fill a block is marked as a `core`. It gets dedicated blocks, which do not need
        to be compared with each other.
        """
        with_component = nodes.select("node", "family", "room").join(
            _components(links), "node", "left"
        )
        grouped = materialize(
            with_component.withColumn("component", F.coalesce("component", "node"))
        )
        with_size = _with_totals(grouped, "component", size=F.sum("room"))
        with_core = with_size.withColumn(
            "core", F.when(F.col("size") >= self.block_texts, F.col("component"))
        ).drop("size")
        blocks = self._blocks(
            with_core.withColumn(
                "family", F.expr("struct(core, if(core IS NULL, family, NULL) AS own)")
            )
        )

        per_block = self.members.join(blocks, "node").groupBy("bucket", "block", "core")
        component_ranges = per_block.agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
        bucket_blocks = materialize(component_ranges.join(buckets, "bucket"))
        annotated = _with_totals(
            bucket_blocks,
            "bucket",
            main=F.mode("core"),
            is_mixed=F.min("low") < F.max("high"),
        )
        outside_main_core = annotated.filter(
            "is_mixed AND (core IS NULL OR core != main)"
        )
        other_blocks = outside_main_core.selectExpr(
            "bucket", "block AS other", "core AS other_core"
        )
        block_pairs = Groups.measure(
            bucket_blocks, ["bucket"], row_cost=self.block_texts
        ).salted_join(bucket_blocks, other_blocks)
        candidate_pairs = block_pairs.filter("core IS NULL OR NOT core <=> other_core")
        return self._compare(
            blocks,
            candidate_pairs.select(
                F.least("block", "other"), F.greatest("block", "other")
            ),
        )

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each `family` into enough blocks for their total slot count (`room`)."""
        with_block_count = _with_totals(
            nodes, "family", parts=F.ceil(F.sum("room") / self.block_texts)
        )
        block_id = F.xxhash64(
            F.col("family").cast("string"), F.pmod(F.xxhash64("node"), "parts")
        )
        return materialize(
            with_block_count.withColumn("block", block_id).drop(
                "family", "room", "parts"
            )
        )

    def _compare(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Compare each pair of blocks in `block_pairs` and return the links found."""
        exploded_block = F.explode(F.array_distinct(F.array("one", "other"))).alias(
            "block"
        )
        exploded_pairs = materialize(
            block_pairs.toDF("one", "other").distinct().select("*", exploded_block)
        )
        contents = blocks.join(self.candidates, "node").select("block", "node", "text")
        gathered = Groups.measure(
            exploded_pairs, ["block"], row_cost=self.block_texts
        ).salted_join(exploded_pairs, contents)
        return materialize(_link_blocks(gathered, self.minhash))


def _filter_by_similarity_bound(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep texts whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that a text's `smallest` candidate contains every shingle the text shares with any other.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            shingles = Shingles(chunk["text"], minhash.shingle_words)
            hashes, first_index, counts = np.unique(
                shingles.hashes().view(np.int64), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "node": chunk["node"].take(shingles.owner[first_index]),
                    "owners": counts,
                }
            )

    partial_counts = texts.select("node", "text").mapInArrow(
        count_shingles, "hash bigint, node bigint, owners bigint"
    )
    shingle_counts = partial_counts.groupBy("hash").agg(
        F.min("node").alias("node"), F.sum("owners").alias("owners")
    )
    unique_counts = (
        shingle_counts.filter("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_intersection = F.expr("n_shingles - coalesce(private, 0)")
    min_union = F.greatest(
        "n_shingles", F.col("n_shingles") + F.col("smallest") - max_intersection
    )
    return texts.join(unique_counts, "node", "left").filter(
        minhash.are_alike(max_intersection, min_union)
    )


def _link_blocks(gathered: DataFrame, minhash: MinHash) -> DataFrame:
    def find_links(texts: pa.Table) -> pa.Table:
        nodes = texts["node"].to_numpy()
        blocks = texts["block"].to_numpy()
        is_left = blocks == blocks[0]
        probe_mask, target_mask = (
            (is_left, is_left)
            if is_left.all()
            else sorted((is_left, ~is_left), key=np.count_nonzero)
        )
        roots = nodes[
            minhash.link(texts["text"].combine_chunks(), probe_mask, target_mask)
        ]
        return pa.table(
            {"source": roots[roots != nodes], "target": nodes[roots != nodes]}
        )

    return gathered.groupBy("one", "other").applyInArrow(
        find_links, "source bigint, target bigint"
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.withColumn("corpus", F.lit(0)), "corpus")


def _with_totals(df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Join per-key aggregates onto each row. Spark can only split a skewed join if they are materialized first."""
    return df.join(
        materialize(
            df.groupBy(key).agg(*[expr.alias(name) for name, expr in totals.items()])
        ),
        key,
    )
