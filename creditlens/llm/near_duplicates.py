"""Near duplicates: a Jaccard join of word shingles through a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.components import components
from creditlens.llm.shared_tables import keep
from creditlens.llm.words import buffers, distinct, gram_codes, mix, slices, word_codes
from creditlens.sources.tables import load_table

SHINGLE_WORDS = 5
# Two texts are linked if 100 * common >= PERCENT * shingles in either.
PERCENT = 75
# Larger sets are matched by the shingles whose code is below this share of all codes.
# The chance that a linked pair has no common one is under 10^-15 (0.6^72).
SAMPLED = 0.4
SMALL_SET = 96
# Bits of the filter that picks the texts to look at again, a megabyte in all.
FILTER_BITS = 1 << 23
# Shingles that one block of a group, and one task, hold at a time.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted codes of the distinct shingles of each text.

    A text with fewer than five words is one shingle, one without words none.
    """
    for _, encoded in buffers(texts):
        codes, bounds = word_codes(encoded)
        for i in range(len(encoded)):
            words = codes[bounds[i] : bounds[i + 1]]
            yield distinct(gram_codes(words, range(min(SHINGLE_WORDS, len(words)))) if len(words) else words)


def _sampled(shingles: np.ndarray) -> np.ndarray:
    return shingles[: np.searchsorted(shingles, np.uint64(int(SAMPLED * 2**64)))]


def _set_code(shingles: np.ndarray) -> int:
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + places), dtype=np.uint64)]))[0].astype(np.int64))


def _set_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(shingle_sets(batch["text"].to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([len(_sampled(s)) for s in sets], pa.int64()),
                pa.array([_set_code(s) for s in sets], pa.int64()),
            ],
            ["doc_id", "n_shingles", "n_sampled", "set_code"],
        )


def _matched_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles by which sets are matched: all of small sets, else the sampled ones.

    Sizes of linked sets differ by a third at most, so sets around `SMALL_SET` do
    both and every linked pair is matched in one way.
    """
    for batch in slices(batches):
        found = []
        for shingles in shingle_sets(batch["text"].to_pylist()):
            if len(shingles):
                code = _set_code(shingles)
                if 100 * (SMALL_SET - 1) >= PERCENT * len(shingles):
                    found.append((code, True, shingles))
                if len(shingles) >= SMALL_SET:
                    found.append((code, False, _sampled(shingles)))
        if found:
            codes, small, shingles = zip(*found, strict=True)
            sizes = [len(s) for s in shingles]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array(codes, np.int64), sizes)),
                    pa.array(np.repeat(np.array(small), sizes)),
                    pa.array(np.concatenate(shingles).view(np.int64)),
                ],
                ["set_code", "small", "shingle"],
            )


def _shared_rare_shingles(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Per set, those of its rarest shingles that another set has too.

    Linked sets share at least PERCENT of the larger one, so of the shingles in a
    set of n, at most n - PERCENT * n / 100 are missing in the other. Ranked by
    frequency, the rarest common one is thus within that many and one of both
    sets. Frequent passages rank last and match only texts that consist of them.
    """
    same = Window.partitionBy("shingle", "small")
    matched = documents.select("text").mapInArrow(_matched_shingles, "set_code long, small boolean, shingle long")
    shared = keep(
        matched.withColumn("frequency", F.count("*").over(same))
        .withColumn("first", F.min("set_code").over(same))
        .withColumn("last", F.max("set_code").over(same))
        .where("first < last")
        .select("set_code", "small", "shingle", "frequency")
        .distinct(),
        "shared-shingles",
    )
    own = Window.partitionBy("set_code", "small")
    alone = F.when(F.col("small"), F.col("n_shingles")).otherwise(F.col("n_sampled")) - F.count("*").over(own)
    rank = alone + F.row_number().over(own.orderBy("frequency", "shingle"))
    enough = F.floor(F.col("n_shingles") * (100 - PERCENT) / 100) + 1
    return (
        shared.join(sets.select("set_code", "n_shingles", "n_sampled").distinct(), "set_code")
        .withColumn("rank", rank)
        .where(F.col("rank") <= enough)
        .select("set_code", "small", "shingle", "n_shingles")
    )


class Group:
    """A block of similar sets with the union of their shingles as an index."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Positions of the sets that link to `query`.

        The query's overlap with the union bounds that with every member, so the
        group is opened only if the union holds enough of the query.
        """
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < PERCENT * len(query):
            return np.empty(0, np.int64)
        members = np.concatenate([self.owners[a:b] for a, b in zip(self.starts[at], self.ends[at], strict=True)])
        common = np.bincount(members, minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= PERCENT * (self.sizes + len(query) - common))


def _links_within(group: Group, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the sets of one block into components, as positions.

    The first set is compared with all others, then every set that is not yet in
    the first one's component. Two sets outside one component have thus been
    compared, and one link per merge is enough.
    """
    part, links = np.arange(len(sets)), []
    for i, query in enumerate(sets):
        if i and part[i] == part[0]:
            continue
        found = group.linked(query)
        for merged in np.setdiff1d(part[found], part[i]):
            links.append((i, int(found[np.argmax(part[found] == merged)])))
            part[part == merged] = part[i]
    return links


def _link_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each block of each family in `rows`, closest sets first."""
    links = []
    for _, block in rows.sort_values(["closeness", "set_code"], ascending=False).groupby(["family", "block"]):
        codes = block["set_code"].to_numpy()
        sets = [np.frombuffer(shingles, np.uint64) for shingles in block["shingles"]]
        if len(sets) > 1:
            links += [(codes[a], codes[b]) for a, b in _links_within(Group(sets), sets)]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def _link_queries(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from queries to blocks they don't belong to, one per component met."""
    links = []
    for _, block in rows.groupby(["family", "block"]):
        members, queries = block[~block["asks"]], block[block["asks"]]
        if not len(members) or not len(queries):
            continue
        codes, parts = members["set_code"].to_numpy(), members["component"].to_numpy()
        group = Group([np.frombuffer(shingles, np.uint64) for shingles in members["shingles"]])
        for code, shingles in zip(queries["set_code"], queries["shingles"], strict=True):
            found = group.linked(np.frombuffer(shingles, np.uint64))
            links += [(code, codes[found[i]]) for i in np.unique(parts[found], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `documents` whose doc_id may be in `ids`, without a shuffle of texts.

    A filter of fixed size lets all rows with an id in `ids` pass and, unless these
    are very many, few others.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("int")
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[ids.select(place.alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    packed = np.packbits(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = np.unpackbits(packed).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(holds[batch["place"].to_numpy()])).select(["doc_id", "text"])

    rows = documents.select("doc_id", "text", place.alias("place"))
    return rows.mapInArrow(pick, documents.select("doc_id", "text").schema)


def _similar_groups(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that share a rare shingle with another, in families cut into blocks.

    Returns family, block, blocks, set_code, closeness and shingles. Sets that
    share one of their rarest shingles are in one family. A family of many
    shingles has several blocks; its closest set, the one with most of its rarest
    shingles in common with others, stands in each of them.
    """
    same = Window.partitionBy("shingle", "small")
    hubs = keep(
        _shared_rare_shingles(documents, sets)
        .withColumn("hub", F.min("set_code").over(same))
        .withColumn("last", F.max("set_code").over(same))
        .where("hub < last")
        .groupBy("set_code", "n_shingles", "hub")
        .agg(F.count("*").alias("shared")),
        "shared-rare-shingles",
    )
    families = components(hubs.select(F.col("set_code").alias("a"), F.col("hub").alias("b")))
    closeness = (F.sum("shared") / F.first("n_shingles")).alias("closeness")
    members = keep(
        families.select(F.col("node").alias("set_code"), F.col("component").alias("family"))
        .join(hubs.groupBy("set_code", "n_shingles").agg(closeness), "set_code")
        .join(sets.groupBy("set_code").agg(F.min("doc_id").alias("first_id")), "set_code"),
        "family-members",
    )
    closest = F.max(F.struct("closeness", "set_code"))["set_code"]
    sizes = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), closest.alias("closest")
    )
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(F.pmod(F.xxhash64("set_code"), "blocks").cast("int"))
    placed = (
        members.join(sizes, "family")
        .withColumn("block", F.explode(F.when(F.col("set_code") == F.col("closest"), every_block).otherwise(own_block)))
        .select("first_id", F.struct("family", "block", "blocks", "set_code", "closeness").alias("member"))
    )

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(shingle_sets(batch["text"].to_pylist()))
            member = batch["member"]
            # Another text may have the same doc_id.
            right = pa.array(np.array([_set_code(s) for s in found]) == member.field("set_code").to_numpy())
            names = [field.name for field in member.type]
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*member.flatten(), packed], [*names, "shingles"]).filter(right)

    texts = _texts_of(documents, members.select(F.col("first_id").alias("doc_id"))).withColumnRenamed("doc_id", "first_id")
    return keep(
        placed.join(texts, placed["first_id"].eqNullSafe(texts["first_id"]))
        .select("text", "member")
        .mapInArrow(attach, "family long, block int, blocks int, set_code long, closeness double, shingles binary"),
        "shingle-groups",
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    `documents` has doc_id and text; words are runs of characters other than
    ASCII white space, A-Z lower-cased. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links, one row per input row.

    Equal sets are first merged. Sets that share one of their rarest shingles,
    which linked sets must, form groups, whose blocks hold the union of their
    members' shingles. A query is compared with the members of a block only if
    its overlap with that union is large enough for a link. In a group of many
    copies most sets link to the closest one and need no further comparison.

    Texts without words have no shingles and link to nothing. Rows that repeat a
    doc_id count as further copies. A null doc_id is never a component_id unless
    the whole component has none. Other columns are not read. An empty table
    gives an empty result.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    sets = keep(texts.mapInArrow(_set_codes, f"doc_id {id_type}, n_shingles long, n_sampled long, set_code long"), "shingle-sets")
    groups = _similar_groups(texts, sets)

    blocks = groups.select("family", "block", "blocks", F.octet_length("shingles").alias("bytes")).agg(
        F.sum("bytes"), F.max("blocks")
    ).first()
    tasks = int((blocks[0] or 0) // (8 * BLOCK_SHINGLES)) + 1
    task = F.pmod(F.xxhash64("family", "block"), F.lit(max(tasks, 8))).alias("task")
    links = keep(groups.groupBy(task).applyInPandas(_link_blocks, "a long, b long"), "near-links")
    linked = keep(components(links), "near-components")
    if (blocks[1] or 1) > 1:
        links = links.union(_links_across_blocks(groups, linked, task))
        linked = keep(components(links), "near-components")

    component = F.coalesce("component", F.col("set_code"))
    labelled = sets.join(linked.withColumnRenamed("node", "set_code"), "set_code", "left").select(
        "doc_id", "n_shingles", component.alias("component")
    )
    first = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _links_across_blocks(groups: DataFrame, linked: DataFrame, task: Column) -> DataFrame:
    """Compare what the closest set of a large family doesn't reach with all its blocks."""
    many = groups.where("blocks > 1").join(linked.withColumnRenamed("node", "set_code"), "set_code", "left")
    many = many.withColumn("component", F.coalesce("component", "set_code"))
    closest = F.max(F.struct("closeness", "set_code", "component"))["component"]
    main = many.groupBy("family").agg(closest.alias("main"))
    asking = (
        many.join(main, "family")
        .where(F.col("component") != F.col("main"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .drop("main")
    )
    rows = many.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    return keep(rows.groupBy(task).applyInPandas(_link_queries, "a long, b long"), "links-across-blocks")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(load_table(spark, data_dir, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """`documents` with one document of each near-duplicate component, the smallest doc_id."""
    first = near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("__first_id")
    )
    return documents.join(first.distinct(), documents["doc_id"].eqNullSafe(F.col("__first_id")), "left_semi")
