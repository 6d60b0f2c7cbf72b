"""Fixity audit of web archive replicas with Merkle trees.

Every record of an archive file is hashed, and the hashes of ever longer ranges of
offsets are hashed into a tree.  Two replicas are compared from their roots down:
only branches with different hashes are followed, so intact archives cost one
comparison and damage is located to the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored

#: Bytes of an archive below one lowest branch, and branches below the next one.
RANGE_BYTES, FANOUT = 1 << 16, 16
#: Pages in one archive file.
PAGES_PER_ARCHIVE = 500


def archive_records(pages: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``record``: WARC resource records of ``page_id``, ``url``, ``html``.

    Pages without id are archived together by a hash of their address.  Equal rows
    are archived as often as they occur; null fields are written empty.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    number = F.coalesce(F.col("page_id"), F.pmod(F.xxhash64("url", "html"), F.lit(2**31)) * -1 - 1)
    header = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nWARC-Record-ID: <urn:page:"), number.cast("string"),
                      F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                      F.lit("\r\n\r\n"))
    records = pages.select(F.floor(number / PAGES_PER_ARCHIVE).alias("archive"), number.alias("number"),
                           F.concat(header, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("number", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "record")


def hash_tree(records: DataFrame) -> DataFrame:
    """``archive``, ``level``, ``slot``, ``hash``: records at level 0 (slot = offset), roots at the highest.

    A branch's hash covers the slots and hashes below it, in order.  All archives
    have as many levels as the longest one needs.
    """
    leaves = stored(records.select("archive", F.lit(0).alias("level"), F.col("offset").alias("slot"),
                                   F.sha2("record", 256).alias("hash")), "fixity")
    end = leaves.agg(F.max("slot")).first()[0] or 0
    tree, below, width, level = leaves, leaves, RANGE_BYTES, 1
    while True:
        parts = F.transform(F.array_sort(F.collect_list(F.struct("slot", "hash"))),
                            lambda s: F.concat_ws(":", s["slot"].cast("string"), s["hash"]))
        below = stored(below.groupBy("archive", F.floor(F.col("slot") / width).alias("slot"))
                       .agg(F.sha2(F.concat_ws(",", parts), 256).alias("hash"))
                       .select("archive", F.lit(level).alias("level"), "slot", "hash"), "fixity")
        tree = tree.union(below)
        end //= width
        if not end:
            return tree
        width, level = FANOUT, level + 1


def differing_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``status`` of records that are ``changed``, ``missing`` or ``added`` in the replica."""
    levels = max((t.agg(F.max("level")).first()[0] or 0) for t in (tree, replica))
    open_ = None
    for level in range(levels, -1, -1):
        ours, theirs = (t.where(F.col("level") == level).select("archive", "slot", F.col("hash").alias(name))
                        for t, name in ((tree, "ours"), (replica, "theirs")))
        if open_ is not None:
            parent = F.floor(F.col("slot") / (RANGE_BYTES if level == 0 else FANOUT)).alias("parent")
            ours, theirs = (t.select("*", parent).join(open_, ["archive", "parent"], "left_semi").drop("parent")
                            for t in (ours, theirs))
        found = ours.join(theirs, ["archive", "slot"], "full").where("NOT ours <=> theirs")
        open_ = stored(found, "fixity").select("archive", F.col("slot").alias("parent"), "ours", "theirs")
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return open_.select("archive", F.col("parent").alias("offset"), status.alias("status"))


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (``archive``, ``offset``, ``record``) in which a replica departs from the original."""
    return differing_records(hash_tree(records), hash_tree(replica))
