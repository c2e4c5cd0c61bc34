"""Extract the article from each web page by wrapper induction.

Pages on the same host share a template. Their DOM trees are aligned by simple tree matching (Yang,
1991) and merged into a wrapper, as in partial tree alignment (Zhai and Liu, 2005). Text that is
constant in a wrapper slot is template text, and text that varies is content. Since ads and teasers
also vary, the article is taken from the region where varying prose is concentrated.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence, Set
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import limit_arrow_batch_size, sanitize_text
from basinframe.llm.dom import PROSE_TAGS, TEXT, Node, parse_page
from basinframe.llm.layouts import COHORT_KEY, LargeHosts, hash_layout, extract_leaves

# Tags, and tokens in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Up to this many siblings are compared pairwise. This only affects performance.
_FEW = 24
_BODY_TEXT_TAGS = PROSE_TAGS | {TEXT, "dl", "figure", "h1", "ol", "ul"}


@dataclass(frozen=True)
class Induction:
    """Wrapper induction settings: the cohort size and the thresholds for constant text.

    A text is constant if it appears in a slot on at least ``constant_share`` of the pages with that
    slot, and on at least two. Inside an ``<article>``, it is removed only if it is constant on at
    least ``min_article_pages`` pages.
    """

    cohort_pages: int = 64
    constant_share: float = 0.8
    min_article_pages: int = 4


@dataclass(eq=False)
class Slot:
    """A wrapper node, with statistics from the page nodes aligned to it."""

    tag: str
    names: str
    children: list[Slot] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    blocks: int = 0
    chars: int = 0
    linked_chars: int = 0
    varying_share: float = 0.0
    landmarks: set[str] = field(default_factory=set)
    surrounds: bool = False
    is_prose: bool = False

    @property
    def weight(self) -> float:
        """The mean fraction of a page's varying prose contained in this slot's subtree."""
        return self.varying_share / self.pages


@dataclass(eq=False)
class AlignedNode:
    """A page node and the wrapper slot it is aligned to."""

    node: Node
    slot: Slot
    children: list[AlignedNode]

    def blocks(self) -> Iterator[tuple[AlignedNode, str]]:
        """Yield this subtree's (node, text) pairs in document order, skipping boilerplate."""
        if not self.slot.surrounds:
            yield from ((self, text) for text, _ in self.node.blocks)
            for child in self.children:
                yield from child.blocks()

    def boxes(self) -> Iterator[AlignedNode]:
        """Yield this node and its descendants in document order, skipping boilerplate."""
        if not self.slot.surrounds:
            yield self
            for child in self.children:
                yield from child.boxes()


# Maps a page node's child index to the matched wrapper child index and their own child matching.
Matching = dict[int, tuple[int, "Matching"]]
# Given a node and text, returns the text's page count and its constant count (0 if it varies).
TextCounter = Callable[[AlignedNode, str], tuple[int, int]]


def extract_main_text(pages: DataFrame, settings: Induction = Induction()) -> DataFrame:
    """Return ``page_id``, ``url`` and the article's blocks joined as ``text`` for every row.

    To avoid skew, large hosts are sorted by layout and split into cohorts that each induce a
    wrapper. Text counts still cover the whole host. Only hashes and compressed trees are shuffled,
    not the HTML. If a host has a single page, all its text is treated as varying. Pages without a
    host are aligned with each other. Null or empty HTML gives empty text, and long pages are not
    truncated. Duplicate rows and null ids are preserved, extra columns are ignored, and empty input
    returns no rows.
    """

    @F.arrow_udf("struct<tree: binary, layout: long>")
    def parse_html(html_batch: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        records = [
            (compress(json.dumps(tree, ensure_ascii=False).encode()), hash_layout(tree))
            for tree in (parse_page(html.as_py()) for html in html_batch)
        ]
        return pa.array(records, pa.struct({"tree": pa.binary(), "layout": pa.int64()}))

    def extract(cohort: pa.Table, counts: pa.Table) -> pa.Table:
        encoded = cohort["tree"].combine_chunks().dictionary_encode()
        trees = [
            json.loads(zstandard.decompress(tree))
            for tree in encoded.dictionary.to_pylist()
        ]
        articles = extract_page_texts(
            list(map(Node.from_lists, trees)), settings, counts
        )
        texts = pa.array(articles, pa.string()).take(encoded.indices)
        return cohort.select(["page_id", "url"]).append_column("text", texts)

    host = F.lower(F.regexp_extract(sanitize_text("url"), r"://([^/?#]*)", 1))
    df = limit_arrow_batch_size(pages).select(
        "page_id", "url", sanitize_text("html"), host.alias("host")
    )
    df = df.withColumn("draw", F.xxhash64("page_id", "url", "html"))
    large_hosts = LargeHosts(df, settings.cohort_pages)
    parsed = df.withColumn("parsed", parse_html("html"))
    trees = large_hosts.deal(
        parsed.select("page_id", "url", "host", "draw", "parsed.*")
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    counts = large_hosts.counts()
    counts = counts.toDF(*counts.columns)
    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return (
        trees.groupBy(*COHORT_KEY)
        .cogroup(counts.groupBy(*COHORT_KEY))
        .applyInArrow(extract, schema)
    )


def extract_page_texts(
    trees: Sequence[Node],
    settings: Induction = Induction(),
    counts: pa.Table | None = None,
) -> list[str]:
    """Induce a wrapper from the trees of distinct pages and use it to extract each page's text.

    If the trees cover only part of a host, pass its ``LargeHosts.counts`` as ``counts``.
    """
    count_text = (
        _make_host_counter(trees, counts, settings)
        if counts
        else _make_wrapper_counter(settings)
    )
    wrapper, pages = Slot("body", ""), {}
    # Names found on only one page may be auto-generated per page, so alignment ignores them.
    name_counts = Counter(names for tree in trees for names in tree.all_names())
    ignored = {
        names
        for names, count in name_counts.items()
        if count == 1 and not _has_boilerplate_name(names)
    }
    # Merge the trees in sorted order so the result is deterministic.
    for i in sorted(range(len(trees)), key=trees.__getitem__):
        pages[i] = _merge_into_wrapper(
            trees[i], wrapper, match_trees(trees[i], wrapper, ignored)[1]
        )
    _accumulate_totals(wrapper)
    _mark_boilerplate(wrapper, wrapper.chars, in_article=False)
    for page in pages.values():
        chars_by_slot: Counter[Slot] = Counter()
        total = _count_varying_chars(page, count_text, chars_by_slot)
        for slot, chars in chars_by_slot.items():
            slot.varying_share += chars / max(total, 1)
    return [_extract_article(pages[i], count_text, settings) for i in range(len(trees))]


def match_trees(
    node: Node, slot: Slot, ignored: Set[str] = frozenset()
) -> tuple[int, Matching]:
    """Find the maximum-weight matching that preserves ancestry and sibling order.

    Uses simple tree matching. Nodes match by tag and names, or by tag alone if the names of both
    are ``ignored``. Each pair has weight 1, plus 1 if its text matches, which anchors the template.
    """
    if (
        node.tag != slot.tag
        or node.names != slot.names
        and not ignored >= {node.names, slot.names}
    ):
        return 0, {}
    if node.tag == TEXT:
        return 1 + (node.blocks[0][0] in slot.texts), {}
    child_nodes = node.children
    child_slots = slot.children
    if not (child_nodes and child_slots):
        return 1, {}
    candidates = _score_child_matches(child_nodes, child_slots, ignored)
    if len(child_nodes) <= _FEW:
        # Greedy fast path: the children's best slots are usually in order and do not conflict.
        candidates = list(candidates)
        total = 1
        matching = {}
        prev_j = -1
        for i, (weights, matches, _) in enumerate(candidates):
            if weight := max(weights):
                if (j := weights.index(weight)) <= prev_j:
                    break
                total, prev_j, matching[i] = total + weight, j, (j, matches[j][1])
        else:
            return total, matching
    # Store two traceback bits per pair: whether the best matching so far needs the slot, and
    # whether it needs the child.
    best = np.zeros(len(child_slots) + 1, int)
    rows = []
    matching = {}
    for weights, matches, overrides in candidates:
        prev_best = best.copy()
        best[1:] = np.maximum.accumulate(
            np.maximum(prev_best[1:], prev_best[:-1] + weights)
        )
        traceback_bits = np.packbits(
            [best[1:] > best[:-1], best[1:] > prev_best[1:]], 1, "little"
        )
        rows.append((traceback_bits, matches, overrides))
    i, j = len(child_nodes) - 1, len(child_slots) - 1
    while min(i, j) >= 0:
        traceback_bits, matches, overrides = rows[i]
        if not traceback_bits.item(0, j // 8) >> j % 8 & 1:
            j -= 1
        elif not traceback_bits.item(1, j // 8) >> j % 8 & 1:
            i -= 1
        else:
            matching[i] = j, overrides.get(j, matches[j])[1]
            i, j = i - 1, j - 1
    return 1 + int(best[-1]), matching


def _score_child_matches(
    nodes: list[Node], slots: list[Slot], ignored: Set[str]
) -> Iterator[tuple]:
    """Yield each child's weights against all slots, its shape's matches and per-slot overrides.

    In long lists, children that differ only in rare texts share a shape whose matches are cached.
    Each child is then rematched against just the few slots that contain its texts.
    """

    def match_all_slots(node: Node) -> tuple[list[int], list[tuple[int, Matching]]]:
        matches = [match_trees(node, slot, ignored) for slot in slots]
        return [weight for weight, _ in matches], matches

    def mask_rare_texts(node: Node, rematch_indices: set[int]) -> Node:
        blocks = tuple((text, 0) for text, _ in node.blocks[:1])
        if blocks and len(slot_indices := slots_by_text.get(blocks[0][0], ())) <= _FEW:
            rematch_indices.update(slot_indices)
            blocks = (("", 0),)
        children = tuple(
            [mask_rare_texts(child, rematch_indices) for child in node.children]
        )
        return Node(node.tag, node.names, children, blocks)

    if min(len(nodes), len(slots)) <= _FEW:
        for child in nodes:
            yield *match_all_slots(child), {}
        return
    slots_by_text, shape_cache = defaultdict(list), {}
    for j, slot in enumerate(slots):
        for text in _collect_texts(slot):
            slots_by_text[text].append(j)
    for child in nodes:
        rematch_indices: set[int] = set()
        if (shape := mask_rare_texts(child, rematch_indices)) not in shape_cache:
            weights, matches = match_all_slots(shape)
            shape_cache[shape] = np.array(weights), matches
        weights, matches = shape_cache[shape]
        overrides = {j: match_trees(child, slots[j], ignored) for j in rematch_indices}
        weights = weights.copy()
        weights[list(overrides)] = [weight for weight, _ in overrides.values()]
        yield weights, matches, overrides


def _collect_texts(slot: Slot) -> set[str]:
    return set(slot.texts).union(*map(_collect_texts, slot.children))


def _has_boilerplate_name(names: str) -> bool:
    return not _BOILERPLATE_NAMES.isdisjoint(names.split())


def _merge_into_wrapper(node: Node, slot: Slot, matching: Matching) -> AlignedNode:
    """Merge a page into the wrapper, inserting a new slot at each unmatched node's position."""
    slot.pages += 1
    slot.texts.update({text for text, _ in node.blocks})
    slot.blocks += len(node.blocks)
    slot.chars += sum(len(text) for text, _ in node.blocks)
    slot.linked_chars += sum(linked_chars for _, linked_chars in node.blocks)
    existing_slots = slot.children
    next_index = 0
    aligned_children = []
    slot.children = []
    for i, child in enumerate(node.children):
        slot_index, child_matching = matching.get(i, (None, {}))
        if slot_index is None:
            slot.children.append(Slot(child.tag, child.names))
        else:
            slot.children += existing_slots[next_index : slot_index + 1]
            next_index = slot_index + 1
        aligned_children.append(
            _merge_into_wrapper(child, slot.children[-1], child_matching)
        )
    slot.children += existing_slots[next_index:]
    return AlignedNode(node, slot, aligned_children)


def _accumulate_totals(slot: Slot) -> None:
    for child in slot.children:
        _accumulate_totals(child)
        slot.blocks += child.blocks
        slot.chars += child.chars


def _mark_boilerplate(slot: Slot, total_chars: int, in_article: bool) -> None:
    """Flag slots that have a high link density or a boilerplate tag or name."""
    names = set(slot.names.split())
    landmarks = ({slot.tag} | names & {"main"}) & {"article", "main", "h1"}
    in_content = in_article or bool(landmarks | names & {"article", "entry", "post"})
    for child in slot.children:
        _mark_boilerplate(child, total_chars, in_content)
        if slot.tag == "h1" and in_article:
            child.surrounds = False
    slot.landmarks = landmarks.union(
        *(c.landmarks for c in slot.children if not c.surrounds)
    )
    has_boilerplate_hint = slot.tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
        slot.names
    )
    has_boilerplate_hint |= not in_content and "header" in names | {slot.tag}
    # Some sites wrap the whole page in a form, or in a container named after the adjacent sidebar.
    wraps_page = bool(slot.landmarks & {"main", "h1"}) and 2 * slot.chars > total_chars
    is_menu = slot.tag == TEXT and 2 * slot.linked_chars > slot.chars
    slot.surrounds = is_menu or has_boilerplate_hint and not wraps_page
    _mark_prose(
        [child for child in slot.children if not child.surrounds and child.blocks]
    )


def _mark_prose(siblings: list[Slot]) -> None:
    """Classify slots as prose or layout. Containers that repeat like paragraphs count as prose."""
    label_counts = Counter((s.tag, s.names) for s in siblings)
    multi_block_labels = {(s.tag, s.names) for s in siblings if s.blocks > s.pages}
    for slot in siblings:
        label = slot.tag, slot.names
        repeats = label_counts[label] > 1 and bool(
            slot.names or label not in multi_block_labels
        )
        is_flat = all(c.is_prose or c.surrounds or not c.blocks for c in slot.children)
        is_cell = slot.tag in ("td", "th") and label not in multi_block_labels
        in_flow = (
            repeats
            or is_cell
            or label == ("section", "")
            or slot.tag in ("table", "tr")
        )
        slot.is_prose = (
            slot.tag in _BODY_TEXT_TAGS or is_flat and in_flow and slot.tag != "article"
        )


def _make_wrapper_counter(settings: Induction) -> TextCounter:
    def count_text(aligned: AlignedNode, text: str) -> tuple[int, int]:
        count = aligned.slot.texts[text]
        return count, count * (count >= settings.constant_share * aligned.slot.pages)

    return count_text


def _make_host_counter(
    trees: Sequence[Node], counts: pa.Table, settings: Induction
) -> TextCounter:
    text_counts = {}
    constant_counts = Counter()
    counts_by_block = {}
    for row in counts.to_pylist():
        text_counts[row["text"]] = row["uses"]
        if row["alike"] >= settings.constant_share * (row["pages"] or 1):
            constant_counts[row["slot"], row["text"]] = row["alike"]
    for leaf in (leaf for tree in trees for leaf in extract_leaves(tree)[1]):
        for (text, _), key in zip(leaf.node.blocks, leaf.texts):
            if key in text_counts:
                n_constant = max(constant_counts[slot, key] for slot in leaf.slots)
                counts_by_block[id(leaf.node), text] = text_counts[key], n_constant
    return lambda aligned, text: counts_by_block.get((id(aligned.node), text), (1, 0))


def _count_varying_chars(
    aligned: AlignedNode, count_text: TextCounter, sizes: Counter[Slot]
) -> float:
    """Count a page's varying characters per slot, weighting text found on n pages by 1 / n."""
    slot = aligned.slot
    if not slot.surrounds:
        stats = (
            (len(text), *count_text(aligned, text)) for text, _ in aligned.node.blocks
        )
        child_sizes = (
            _count_varying_chars(child, count_text, sizes) for child in aligned.children
        )
        sizes[slot] = sum(
            size / n for size, n, n_constant in stats if n_constant < 2
        ) + sum(child_sizes)
    return sizes[slot]


def _prose_weight(slot: Slot) -> float:
    """Score the varying prose in a slot's children. Containers may be comments, so count half."""
    prose = [child for child in slot.children if child.is_prose]
    shares = sum(
        child.varying_share / (1 if child.tag in _BODY_TEXT_TAGS else 2)
        for child in prose
    )
    has_headline = any(child.tag == "h1" and child.weight for child in prose)
    return shares / slot.pages * (4 if has_headline else 1) * (not slot.is_prose)


def _find_article_region(page: AlignedNode) -> list[AlignedNode]:
    """Return the ``<article>`` node or the top-scoring slot's prose, along with its headline."""
    nodes = list(page.boxes())
    best = max(nodes, key=lambda node: _prose_weight(node.slot))
    articles = [node for node in nodes if node.slot.tag == "article"]
    headlines = [node for node in nodes if node.slot.tag == "h1" and node.slot.weight]
    titled = [node for node in articles if "h1" in node.slot.landmarks]
    enclosing = [node for node in articles if best in node.boxes()]
    prose_indices = [
        i for i, c in enumerate(best.children) if c.slot.is_prose and c.slot.weight
    ]
    if (
        candidates := titled
        or enclosing
        or articles * (len(articles) == 1 and not headlines)
    ):
        region = [max(candidates, key=lambda node: node.slot.weight)]
    elif prose_indices:
        region = best.children[prose_indices[0] : prose_indices[-1] + 1]
    else:
        return [best]
    if any("h1" in node.slot.landmarks for node in region):
        return region
    preceding = set(nodes[: nodes.index(region[0])])
    return [node for node in headlines if node in preceding][-1:] + region


def _extract_article(
    page: AlignedNode, count_text: TextCounter, settings: Induction
) -> str:
    region = _find_article_region(page)
    has_article_tag = region[-1].slot.tag == "article"
    min_pages = settings.min_article_pages if has_article_tag else 2
    blocks = [block for node in region for block in node.blocks()]
    full_text = "\n".join(text for _, text in blocks)
    varying_text = "\n".join(
        text for node, text in blocks if count_text(node, text)[1] < min_pages
    )
    # If the cohort consists of duplicates of one article, the constant text is the article itself.
    constant_chars = len(full_text) - len(varying_text)
    mean_chars = sum(node.slot.chars / node.slot.pages for node in region)
    are_duplicates = (
        2 * constant_chars > mean_chars if has_article_tag else not page.slot.weight
    )
    return full_text if are_duplicates else varying_text
