"""Group the pages of large hosts by layout and compute host-wide text frequencies.

Independently induced wrappers share no slots, so a slot is identified by a hash of its location.
Each text has three slots: its path of tags and names within the host, its tag path among pages with
the same set of tag paths, and its position among pages with the same layout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basinframe.llm.dom import TEXT, Node, parse_page
from basinframe.operators.skew import Lookup, lookup
from basinframe.runtime import materialize

COHORT_KEY = ["host", "layout", "cohort"]

# Shifts an unsigned hash into the range of Spark's long.
_INT64_OFFSET = 1 << 63
_OUTLINE_SCHEMA = (
    "struct<digest: long, layout: long, slots: array<long>, "
    "texts: array<struct<text: long, slots: array<long>>>>"
)
_HASHES_TYPE = pa.list_(pa.int64())
_TEXTS_TYPE = pa.list_(pa.struct({"text": pa.int64(), "slots": _HASHES_TYPE}))
_OUTLINE_TYPE = pa.struct(
    dict(digest=pa.int64(), layout=pa.int64(), slots=_HASHES_TYPE, texts=_TEXTS_TYPE)
)


class Leaf(NamedTuple):
    """A text node with its slot hashes and one hash per text block, seeded by its tag path."""

    node: Node
    slots: list[int]
    texts: list[int]


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest("\0".join(map(str, parts))) - _INT64_OFFSET


def hash_layout(tree: Node) -> int:
    """Hash a tree's tag structure, collapsing runs of identical siblings such as comments."""
    return _locate_text_nodes(_build_skeleton(tree, []))[0]


def extract_leaves(tree: Node) -> tuple[int, list[Leaf]]:
    """Return a page's layout hash and text nodes."""
    nodes: list[Node] = []
    layout, locations = _locate_text_nodes(_build_skeleton(tree, nodes))
    return layout, [
        Leaf(
            node,
            slots,
            [xxh3_64_intdigest(text, path) - _INT64_OFFSET for text, _ in node.blocks],
        )
        for node, (path, slots) in zip(nodes, locations)
    ]


def _build_skeleton(node: Node, text_nodes: list[Node]) -> tuple:
    """Return the tree without text, appending text nodes to ``text_nodes`` in document order."""
    if node.tag == TEXT:
        text_nodes.append(node)
    return (
        node.tag,
        node.names,
        tuple([_build_skeleton(child, text_nodes) for child in node.children]),
    )


@lru_cache(maxsize=128)
def _locate_text_nodes(skeleton: tuple) -> tuple[int, list[tuple[int, list[int]]]]:
    """Return a skeleton's layout hash and each text node's tag path hash and slots."""

    def hash_shape(node: tuple) -> int:
        runs = groupby([hash_shape(child) for child in node[2]])
        shapes[id(node)] = _hash(node[0], *(shape for shape, _ in runs))
        return shapes[id(node)]

    def walk(
        node: tuple, named_path: int, tag_path: int, pos: int
    ) -> Iterator[tuple[int, int, int]]:
        if node[0] == TEXT:
            yield named_path, tag_path, pos
        for i, (_, run) in enumerate(groupby(node[2], lambda child: shapes[id(child)])):
            for child in run:
                yield from walk(
                    child,
                    _hash(named_path, *child[:2]),
                    _hash(tag_path, child[0]),
                    _hash(pos, i),
                )

    shapes: dict[int, int] = {}
    layout = hash_shape(skeleton)
    locations = list(walk(skeleton, 0, 1, layout))
    path_set_hash = _hash(*sorted({tag_path for _, tag_path, _ in locations}))
    return layout, [
        (tag_path + _INT64_OFFSET, [named_path, _hash(path_set_hash, tag_path), pos])
        for named_path, tag_path, pos in locations
    ]


def _build_outline(markup: str) -> tuple:
    tree = parse_page(markup)
    slots_by_text = defaultdict(set)
    layout, leaves = extract_leaves(tree)
    for leaf in leaves:
        for text in leaf.texts:
            slots_by_text[text].update(leaf.slots)
    all_slots = sorted(set().union(*slots_by_text.values()))
    digest = _hash(_build_skeleton(tree, []), [leaf.texts for leaf in leaves])
    return (
        digest,
        layout,
        all_slots,
        [(text, sorted(slots)) for text, slots in slots_by_text.items()],
    )


class LargeHosts:
    """Hashed page outlines for the hosts in ``rows`` with more than ``cohort_pages`` pages.

    Input rows need ``host``, ``html`` and ``draw``, a hash used for cohort assignment.
    """

    def __init__(self, rows: DataFrame, cohort_pages: int) -> None:
        @F.arrow_udf(_OUTLINE_SCHEMA)
        def to_outline(markup: pa.Array) -> pa.Array:
            return pa.array(
                [_build_outline(html.as_py()) for html in markup], _OUTLINE_TYPE
            )

        page_count = F.col("count")
        hosts = (
            rows.groupBy("host")
            .count()
            .filter(page_count > cohort_pages)
            .select("host")
        )
        pages = lookup(rows, hosts, ["host"], "inner").withColumn(
            "outline", to_outline("html")
        )
        self._outlines = materialize(pages.select("host", "draw", "outline.*"))

        n_cohorts = F.ceil(page_count / cohort_pages)
        is_shared = (F.min("digest") < F.max("digest")).alias("is_shared")
        sizes = self._outlines.groupBy("host", "layout").agg(
            F.count("*").alias("count"), is_shared
        )
        shared_layouts = sizes.filter("is_shared").select(
            "host", "layout", n_cohorts.alias("own")
        )
        self._layouts = Lookup(shared_layouts)
        unmatched = self._layouts.join(self._outlines, ["host", "layout"]).filter(
            F.isnull("own")
        )
        self._others = Lookup(
            unmatched.groupBy("host").count().select("host", n_cohorts.alias("mixed"))
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``COHORT_KEY``. Small hosts and unshared layouts use mixed cohorts."""
        joined = self._layouts.join(
            self._others.join(rows, ["host"]), ["host", "layout"]
        )
        cohort = F.pmod("draw", F.coalesce("own", "mixed", F.lit(1)))
        layout = F.when(F.isnotnull("own"), F.col("layout"))
        return joined.withColumns({"layout": layout, "cohort": cohort}).drop(
            "draw", "own", "mixed"
        )

    def counts(self) -> DataFrame:
        """Return host-wide counts for each cohort's repeated ``text`` and ``slot`` hashes.

        Counts are over the host's distinct pages: ``uses`` counts those with the text at that tag
        path, ``pages`` those with the slot, and ``alike`` those with the text in the slot.
        """
        count = F.count("*")
        digest_counts = self._outlines.groupBy("host", "digest").agg(
            count.alias("copies")
        )
        flagged = lookup(
            self._outlines, digest_counts.filter("copies > 1"), ["host", "digest"]
        )
        duplicates = flagged.filter(F.isnotnull("copies")).select(
            "host", "digest", "slots", "texts"
        )
        unique_pages = flagged.filter(F.isnull("copies")).select(duplicates.columns)
        deduplicated = unique_pages.unionByName(duplicates.distinct())

        slots = deduplicated.select("host", F.explode("slots").alias("slot"))
        slot_counts = (
            slots.groupBy("host", "slot").agg(count.alias("pages")).filter("pages > 1")
        )
        texts = deduplicated.select("host", F.inline("texts"))
        repeated = Lookup(
            texts.groupBy("host", "text").agg(count.alias("uses")).filter("uses > 1")
        )

        def join_repeated(blocks: DataFrame) -> DataFrame:
            return repeated.join(blocks, ["host", "text"], "inner")

        slot = F.explode("slots").alias("slot")
        slot_texts = join_repeated(texts).select("host", slot, "text", "uses")
        pair_counts = slot_texts.groupBy(*slot_texts.columns).agg(count.alias("alike"))
        cohort_texts = join_repeated(
            self.deal(self._outlines).select(*COHORT_KEY, F.inline("texts"))
        )
        # Repartition before exploding so that each text is shuffled once, with all of its slots.
        partitioned = cohort_texts.select(*COHORT_KEY, "text", "slots").repartition(
            *COHORT_KEY
        )
        cohort_pairs = partitioned.select(*COHORT_KEY, slot, "text").distinct()
        return lookup(
            cohort_pairs,
            lookup(pair_counts, slot_counts, ["host", "slot"]),
            ["host", "slot", "text"],
        )
