"""Join documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their sets reaches a
threshold; linked documents form components. The join is exact:

1. Shingles are dealt over buckets to see which of them other documents have
   too. A document can only link when enough of its shingles are shared, and
   most documents end here.
2. Of documents with equal sets, one stands for all.
3. Shingles are ordered by how many documents have them, rare ones first. Two
   similar sets have one of their first shingles in common (prefix filter), so
   documents that are connected through first shingles form families, and no
   link leaves a family.
4. Each family's sets go into a prefix tree, most frequent shingles first so that
   beginnings are shared, and the tree is searched for similar sets.

A family too large for one task is cut into blocks that all hold its first
document. Blocks then only exchange documents that are not in the family's
largest component yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.arrowmap import parts
from roastery.llm.components import connected_components
from roastery.llm.staging import staged
from roastery.llm.textarrays import Words, mix, segment_sums, text_buffer
from roastery.llm.trie import SetTrie

# Shingles that one bucket is meant for, and that one prefix tree may hold.
BUCKET_SHINGLES = 1 << 20
TREE_SHINGLES = 1 << 21
# Up to so many document ids (16 bytes each in memory, twice that while built) are sent to all executors.
MOST_BROADCAST_IDS = 2_000_000


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending hashes, and n + 1 offsets by text.

    A text with fewer than ``width`` words has one shingle, all its words.
    """
    words = Words(*text_buffer(column))
    shingles, of = words.shingles(width)
    counts, n_words = np.diff(of), np.diff(words.of)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        whole = mix(segment_sums(mix(words.hash + mix(np.arange(len(words.hash), dtype=np.uint64) - np.repeat(words.of[:-1], n_words).astype(np.uint64))), words.of))
        shingles = np.insert(shingles, of[short], whole[short])
        counts[short] = 1
        of = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(of[:-1].tolist(), of[1:].tolist(), strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[of[:-1][counts > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[of]


def _summaries(docs: DataFrame, text: str, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b): size and 128-bit digest of each document's set."""
    def run(batches):
        for batch in batches:
            for part in parts(batch, text):
                shingles, of = shingle_sets(part.column(text), width)
                digests = [pa.array(segment_sums(mix(shingles + np.uint64(k)), of).view(np.int64)) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(of)), *digests],
                                                 names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long")


_POSTINGS = "bucket int, part long, docs binary, sizes binary, owners binary, shingles binary"


def _postings(doc: np.ndarray, of: np.ndarray, shingles: np.ndarray, buckets: int, kind: type) -> pa.RecordBatch:
    """A row for each bucket that has shingles of these documents, which ``part`` names by the first of them.

    ``kind`` uint32 keeps half of each hash: enough to count by.
    """
    owner = np.repeat(np.arange(len(doc)), np.diff(of)).astype(np.uint32)
    bucket = (shingles % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    values = (shingles >> np.uint64(32)).astype(np.uint32) if kind is np.uint32 else shingles
    for b in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[b]:bounds[b + 1]]
        present, local = np.unique(owner[own], return_inverse=True)
        small = np.uint16 if len(present) < 1 << 16 else np.uint32
        rows.append((int(b), int(doc[0]), doc[present].tobytes(), np.diff(of)[present].astype(np.int32).tobytes(), local.astype(small).tobytes(), values[own].tobytes()))
    columns = zip(*rows, strict=True) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), *[pa.binary()] * 4), strict=True)],
                                      names=["bucket", "part", "docs", "sizes", "owners", "shingles"])


def _shared(table: pa.Table, kind: type) -> tuple[np.ndarray, ...]:
    """All postings of a bucket whose shingle another posting has too: (document, its size, shingle, number of postings)."""
    docs, sizes, shingles = [], [], []
    for row in table.select(["docs", "sizes", "owners", "shingles"]).to_pylist():
        values, doc = np.frombuffer(row["shingles"], kind), np.frombuffer(row["docs"], np.int64)
        owners = np.frombuffer(row["owners"], np.uint16 if len(row["owners"]) == 2 * len(values) else np.uint32)
        docs.append(doc[owners])
        sizes.append(np.frombuffer(row["sizes"], np.int32)[owners])
        shingles.append(values)
    doc, size, shingle = np.concatenate(docs), np.concatenate(sizes), np.concatenate(shingles)
    order = np.argsort(shingle)
    ordered = shingle[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    frequency = np.repeat(np.diff(first, append=len(ordered)), np.diff(first, append=len(ordered)))
    several = frequency > 1
    order = order[several]
    return doc[order], size[order], shingle[order], frequency[several]


def _linkable(docs: DataFrame, summaries: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """``summaries`` of documents that share enough of their shingles with any others to link at all."""
    total = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(1, total // BUCKET_SHINGLES)

    def deal(batches):
        for batch in batches:
            for part in parts(batch, text):
                shingles, of = shingle_sets(part.column(text), width)
                yield _postings(part.column("doc_id").to_numpy(), of, shingles, buckets, np.uint32)

    def count(table: pa.Table) -> pa.Table:
        # One answer for each row dealt out: how many of its shingles each document shares.
        rows = table.select(["part", "docs", "sizes", "owners", "shingles"]).to_pylist()
        shingle = np.concatenate([np.frombuffer(r["shingles"], np.uint32) for r in rows])
        order = np.argsort(shingle)
        same = shingle[order][1:] == shingle[order][:-1]
        several = np.zeros(len(shingle), bool)
        several[order[1:][same]] = several[order[:-1][same]] = True
        answers, at = [], 0
        for r in rows:
            n = len(r["shingles"]) // 4
            owners = np.frombuffer(r["owners"], np.uint16 if len(r["owners"]) == 2 * n else np.uint32)
            shared = np.bincount(owners[several[at:at + n]], minlength=len(r["docs"]) // 8)
            found = np.flatnonzero(shared)
            answers.append((np.frombuffer(r["docs"], np.int64)[found].tobytes(), np.frombuffer(r["sizes"], np.int32)[found].tobytes(),
                            shared[found].astype(np.int32).tobytes()))
            at += n
        return pa.table({"part": table["part"], **{c: pa.array(v, pa.binary()) for c, v in zip(("docs", "sizes", "shared"), zip(*answers, strict=True), strict=True)}})

    def decide(table: pa.Table) -> pa.Table:
        doc, size, n = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("docs", np.int64), ("sizes", np.int32), ("shared", np.int32)))
        found, at, which = np.unique(doc, return_index=True, return_inverse=True)
        return pa.table({"doc": found[100 * np.bincount(which, n, len(found)) >= percent * size[at].astype(np.int64)]})

    shared = docs.select("doc_id", text).where(F.col("doc_id").isNotNull()).mapInArrow(deal, _POSTINGS) \
        .groupBy("bucket").applyInArrow(count, "part long, docs binary, sizes binary, shared binary") \
        .groupBy("part").applyInArrow(decide, "doc long").distinct()
    return summaries.join(shared, F.col("doc_id") == F.col("doc")).drop("doc")


def _ordered_sets(docs: DataFrame, chosen: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """Sets of the ``chosen`` documents without shingles that no other one has.

    Returns doc, size (of the whole set), shingles (packed hashes, by how many
    documents have them and then by value, ascending), frequencies (packed) and
    ``first``: how many of them belong to the prefix in which any similar set
    has one too. Documents without such a prefix can't link and are left out.
    """
    n_chosen, total = chosen.agg(F.count("*"), F.sum("n_shingles")).first()
    wanted = chosen.select("doc_id")
    # A few ids go to the texts; only for more do the texts have to be shuffled.
    texts = docs.select("doc_id", text).join(F.broadcast(wanted) if n_chosen <= MOST_BROADCAST_IDS else wanted, "doc_id", "left_semi")
    buckets = max(1, (total or 0) // BUCKET_SHINGLES)

    def deal(batches):
        for batch in batches:
            for part in parts(batch, text):
                shingles, of = shingle_sets(part.column(text), width)
                yield _postings(part.column("doc_id").to_numpy(), of, shingles, buckets, np.uint64)

    def shared(table: pa.Table) -> pa.Table:
        doc, size, shingle, frequency = _shared(table, np.uint64)
        order = np.argsort(doc, kind="stable")
        doc, size, shingle, frequency = doc[order], size[order], shingle[order], frequency[order].astype(np.uint32)
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(doc))[:len(first)]
        pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())
        return pa.table({"doc": doc[first], "size": size[first].astype(np.int64), "shingles": pack(shingle), "frequencies": pack(frequency)})

    pieces = texts.mapInArrow(deal, _POSTINGS).groupBy("bucket").applyInArrow(shared, "doc long, size long, shingles binary, frequencies binary")
    # Together at most the shingles of one document.
    whole = pieces.groupBy("doc").agg(F.first("size").alias("size"), F.collect_list(F.struct("shingles", "frequencies")).alias("pieces"))

    def arrange(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                shingle = np.frombuffer(b"".join(p["shingles"] for p in row["pieces"]), np.uint64)
                frequency = np.frombuffer(b"".join(p["frequencies"] for p in row["pieces"]), np.uint32)
                # Rows that repeat a document bring its shingles again.
                shingle, at = np.unique(shingle, return_index=True)
                frequency = frequency[at]
                order = np.lexsort((shingle, frequency))
                size = row["size"]
                prefix = size - -(-percent * size // 100) + 1
                first = prefix - (size - len(shingle))
                if first > 0:
                    rows.append((row["doc"], size, shingle[order].tobytes(), frequency[order].tobytes(), first))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc", "size", "shingles", "frequencies", "first"])

    return whole.mapInArrow(arrange, "doc long, size long, shingles binary, frequencies binary, first long")


def _families(sets: DataFrame) -> DataFrame:
    """(node, component): documents that are connected through shingles of their prefixes."""
    def prefixes(batches):
        for batch in batches:
            firsts = batch.column("first").to_pylist()
            runs = [np.frombuffer(s, np.int64, n) for s, n in zip(batch.column("shingles").to_pylist(), firsts, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("doc").to_numpy(), firsts)),
                                              pa.array(np.concatenate(runs) if runs else np.zeros(0, np.int64))], names=["doc", "shingle"])

    entries = staged(sets.select("doc", "shingles", "first").mapInArrow(prefixes, "doc long, shingle long"), "prefixes")
    hubs = entries.groupBy("shingle").agg(F.min("doc").alias("hub"))
    return connected_components(entries.join(hubs, "shingle").where("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct())


def _search_trees(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found among the sets (cell, family, doc, component, size, shingles, frequencies) of each cell."""
    def run(table: pa.Table) -> pa.Table:
        family = table["family"].to_numpy()
        order = np.argsort(family, kind="stable")
        a, b = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            if len(rows) < 2:
                continue
            own = table.take(pa.array(rows))
            sets = [np.frombuffer(s, np.uint64) for s in own["shingles"].to_pylist()]
            joined, frequency = np.concatenate(sets), np.concatenate([np.frombuffer(s, np.uint32) for s in own["frequencies"].to_pylist()])
            values, at, number = np.unique(joined, return_index=True, return_inverse=True)
            # Numbers in the tree's order: most frequent first.
            rank = np.empty(len(values), np.int64)
            rank[np.lexsort((values, -frequency[at].astype(np.int64)))] = np.arange(len(values))
            numbered = [np.sort(s) for s in np.split(rank[number], np.cumsum([len(s) for s in sets])[:-1])]
            docs, (_, before) = own["doc"].to_numpy(), np.unique(own["component"].to_numpy(), return_inverse=True)
            after = SetTrie(numbered, own["size"].to_numpy()).join(before, percent)
            _, first = np.unique(after, return_index=True)
            name = dict(zip(after[first].tolist(), docs[first].tolist(), strict=True))
            a += docs.tolist()
            b += [name[g] for g in after.tolist()]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = ["cell", "family", "doc", "component", "size", "shingles", "frequencies"]
    return cells.select(*columns).groupBy("cell").applyInArrow(run, "a long, b long").where("a != b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the sets that similar pairs connect."""
    member = sets.join(_families(sets).select(F.col("node").alias("doc"), F.col("component").alias("family")), "doc") \
        .withColumn("n", F.octet_length("shingles") / 8)
    totals = member.groupBy("family").agg(F.sum("n").alias("total"))
    member = staged(member.join(totals, "family").withColumn("blocks", F.ceil(F.col("total") / TREE_SHINGLES)), "families")
    cells = max(1, int((member.agg(F.sum("n")).first()[0] or 0) // TREE_SHINGLES) * 4)
    small = member.where("blocks = 1").withColumn("cell", F.pmod(F.xxhash64("family"), F.lit(cells)))
    # The first document of a large family is in all its blocks.
    block = F.when(F.col("doc") == F.col("family"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc"), F.col("blocks"))))
    large = member.where("blocks > 1").withColumn("block", F.explode(block))
    in_blocks = large.withColumn("cell", F.xxhash64("family", "block"))
    columns = ["cell", "family", "doc", "size", "shingles", "frequencies"]
    links = staged(_search_trees(small.select(*columns).unionByName(in_blocks.select(*columns)).withColumn("component", F.col("doc")), percent), "links")
    if member.where("blocks > 1").isEmpty():
        return links

    # Between blocks, only documents outside the largest component of their family can bring new links.
    found = connected_components(links)
    labelled = member.where("blocks > 1").join(found, F.col("doc") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "doc")).drop("node")
    largest = labelled.groupBy("family", "component").agg(F.count("*").alias("members")) \
        .groupBy("family").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    labelled = staged(labelled.join(largest, "family"), "labelled")
    outside = labelled.where("component != largest")
    chunks = outside.groupBy("family").agg(F.ceil(F.sum("n") / TREE_SHINGLES).alias("chunks"))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    all_chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    paired = labelled.join(chunks, "family")
    home = paired.withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks"))).withColumn("chunk", all_chunks)
    guests = paired.where("component != largest").withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), "doc"), F.col("chunks"))) \
        .withColumn("block", all_blocks)
    meeting = home.unionByName(guests).withColumn("cell", F.xxhash64("family", "block", "chunk")).dropDuplicates(["cell", "doc"])
    further = staged(_search_trees(meeting, percent), "links")
    return links.unionByName(further)


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs without blanks, A-Z in lower case; a set holds the distinct
    runs of ``width`` words, or all words as one run if there are fewer. Two
    documents link when their sets' Jaccard similarity is ``percent`` / 100 or
    more. ``component_id`` is the smallest doc_id that links reach. A text
    without words, or a null, links with nothing. Rows with the same doc_id
    count as linked. Rows with a null doc_id are returned without links.
    """
    summaries = staged(_summaries(docs, text, width), "shingle-counts")
    filled = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    linkable = staged(_linkable(docs, filled, text, width, percent), "linkable")
    # One document stands for all with an equal set.
    digest = ["set_a", "set_b", "n_shingles"]
    classes = staged(linkable.groupBy(*digest).agg(F.min("doc_id").alias("first_doc")), "classes")
    chosen = classes.select(F.col("first_doc").alias("doc_id"), "n_shingles")
    sets = staged(_ordered_sets(docs, chosen, text, width, percent), "sets")
    components = connected_components(_links(sets, percent))
    named = classes.join(components, F.col("first_doc") == F.col("node"), "left") \
        .select(*digest, F.coalesce("component", "first_doc").alias("component_id"))
    members = linkable.join(named, digest).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return summaries.select("doc_id", "n_shingles").join(members, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _sent(ids: DataFrame) -> DataFrame:
    """A stored table of ids, sent to the texts unless there are too many; only then do the texts have to be shuffled."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest id of each component of similar documents.

    Of rows that repeat its id, the one with the greatest text stays. Rows with a null id all stay.
    """
    found = staged(join_similar(docs, width, percent).select("doc_id", "component_id"), "components")
    others = staged(found.where("component_id != doc_id").select("doc_id").distinct(), "similar")
    repeated = staged(found.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs.join(_sent(others), "doc_id", "left_anti").select(docs.columns)
    once = docs.join(_sent(others.unionByName(repeated)), "doc_id", "left_anti").select(docs.columns)
    row = F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit("")))
    return once.unionByName(docs.join(_sent(repeated), "doc_id", "left_semi").groupBy("doc_id").agg(row.alias("row")).select("row.*"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its number of distinct four-word shingles and its component at a similarity of 0.85."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), width=4, percent=85)
