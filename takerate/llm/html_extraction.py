"""Main-text extraction by consensus among the pages of a host.

Scoring a page in isolation is unreliable: its comments may be longer than its article. However, a
host renders its pages from a few templates. Each page therefore scores its containers and votes for
the tag-and-class path of the best one. Spark aggregates the votes per host, and a second pass
extracts each page using the winning path. The same aggregation identifies containers with identical
text on most pages, which are removed as boilerplate.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.llm.batches import slice_by_bytes, make_text_udf
from takerate.llm.columns import sanitize_text
from takerate.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, WRAPPER_TAGS, HtmlTree
from takerate.operators.joins import skew_join
from takerate.session import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
DIGITS_PATTERN = re.compile(r"\d+")
# Classes such as ``sidebar-left`` may describe the page layout rather than the sidebar itself.
LAYOUT_NAME_PATTERN = re.compile(
    r"sidebar[-_]*(?:left|right)|(?:left|right)[-_]*sidebar", re.IGNORECASE
)
# Fraction of a container's score that propagates to its parent.
SCORE_INHERITANCE_FACTOR = 0.6
HEADLINE_BONUS = 1.5
# A list or container is treated as a menu if its link density reaches this threshold.
MENU_LINK_SHARE = 0.7
# Minimum vote count, and minimum share of the host's votes, for a path to win.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.1
# A container is boilerplate if its text never varies and it appears on at least this many distinct
# pages and on at least half of the host's pages.
MIN_REPEATS = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each ``(page_id, url, html)`` row, removing boilerplate.

    The result has ``page_id``, ``url``, ``text``, ``n_chars``, the ``path`` of the selected
    container and ``by_consensus``. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. A page with no host, or with none of its host's
    winning paths, falls back to its own best container. Null or empty HTML yields empty text.
    Duplicate pages vote once, ties between paths are broken by score, and every input row produces
    one output row.
    """
    host = F.lower(F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1))
    pages = pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )

    def extract_batch(
        htmls: pa.Array, winners: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        rows = zip(htmls.to_pylist(), winners.to_pylist(), boilerplate.to_pylist())
        return pa.array(
            [
                Page(html, boilerplate_paths or ()).article(winning_paths or ())
                for html, winning_paths, boilerplate_paths in rows
            ]
        )

    extract_udf = make_text_udf(
        extract_batch, "text string, path string, by_consensus boolean"
    )
    pages_with_consensus = skew_join(
        pages, _compute_host_consensus(pages), ["host"], "left"
    )
    extracted = pages_with_consensus.withColumn(
        "article", extract_udf("html", "winners", "boilerplate")
    )
    return extracted.select(
        "page_id",
        "url",
        "article.text",
        F.length("article.text").cast("long").alias("n_chars"),
        "article.path",
        "article.by_consensus",
    )


def _compute_host_consensus(pages: DataFrame) -> DataFrame:
    """Return the ``winners`` (best first) and ``boilerplate`` path hashes for each ``host``."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in slice_by_bytes(full_batch["html"])
        ):
            rows = zip(batch["host"].to_pylist(), map(Page, batch["html"].to_pylist()))
            records = [
                {"host": host, **record}
                for host, page in rows
                for record in page.ballot()
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    pages_with_host = pages.filter(F.col("host") != "").select("host", "html")
    schema = (
        "host string, page long, path long, wording long, score long, is_best boolean"
    )
    page_votes = pages_with_host.mapInArrow(emit_votes, schema).distinct()
    path_stats = materialize(
        page_votes.groupBy("host", "path").agg(
            F.count("*").alias("n_pages"),
            F.count_if("is_best").alias("votes"),
            F.sum("score").alias("score"),
            (F.min("wording") == F.max("wording")).alias("never_varies"),
        )
    )
    host_totals = path_stats.groupBy("host").agg(F.sum("votes").alias("n_voters"))
    votes = F.col("votes")
    n_voters = F.col("n_voters")
    is_boilerplate = F.col("never_varies") & (
        F.col("n_pages") >= F.greatest(F.lit(MIN_REPEATS), n_voters / 2)
    )
    is_winner = ~is_boilerplate & (
        votes >= F.greatest(F.lit(MIN_VOTES), n_voters * MIN_VOTE_SHARE)
    )
    # The share thresholds bound both collected lists: at most ten winners, and at most twice as
    # many boilerplate paths as an average page has containers.
    sort_key = F.when(is_winner, F.struct("votes", "score", "path"))
    classified_paths = skew_join(path_stats, host_totals, ["host"]).filter(
        is_winner | is_boilerplate
    )
    return materialize(
        classified_paths.groupBy("host").agg(
            F.sort_array(F.collect_list(sort_key), asc=False)["path"].alias("winners"),
            F.collect_list(F.when(is_boilerplate, F.col("path"))).alias("boilerplate"),
        )
    )


class Page:
    """A parsed page with the generalised path and content score of each container."""

    def __init__(self, html: str, boilerplate: Sequence[int] = ()):
        tree = HtmlTree(html)
        self.elements = tree.elements
        self.steps = self._steps()
        self.paths = [0]
        for element, step in zip(self.elements[1:], self.steps[1:]):
            self.paths.append(_hash(step, self.paths[element.parent]))
        is_dropped = self._dropped(tree, frozenset(boilerplate))
        self.blocks = [block for block in tree.blocks if not is_dropped[block.element]]
        self.scores = self._scores()

    def ballot(self) -> list[dict]:
        """Return one record per path with text: its score, content hash and whether it is best."""
        if not self.blocks:
            return []
        content_hashes = [0] * len(self.elements)
        for block in self.blocks:
            content_hashes[block.element] += _hash(block.text)
        self._add_to_ancestors(content_hashes)
        hash_by_path = defaultdict(int)
        score_by_path = defaultdict(float)
        for i, score in self.scores.items():
            if content_hashes[i]:
                hash_by_path[self.paths[i]] += content_hashes[i]
                score_by_path[self.paths[i]] += score
        best_path = self.paths[self._best()]
        return [
            {
                "page": content_hashes[0] % 2**63,
                "path": path,
                "wording": content_hash % 2**63,
                "score": int(score_by_path[path]),
                "is_best": path == best_path,
            }
            for path, content_hash in hash_by_path.items()
        ]

    def article(self, winners: Sequence[int]) -> dict:
        """Extract the text at the first winning path on the page, or else at its own best path."""
        consensus_path = next((path for path in winners if path in self.paths), None)
        selected_path = (
            self.paths[self._best()] if consensus_path is None else consensus_path
        )
        is_selected = [path == selected_path for path in self.paths]
        for i, element in enumerate(self.elements):
            is_selected[i] |= is_selected[element.parent]
        ancestors = self._lineage(self.paths.index(selected_path))
        if (headline := self._outer_headline(is_selected, ancestors)) is not None:
            is_selected[headline] = True
        return {
            "text": "\n".join(
                block.text for block in self.blocks if is_selected[block.element]
            ),
            "path": ">".join(self.steps[i] for i in reversed(ancestors)),
            "by_consensus": consensus_path is not None,
        }

    def _steps(self) -> list[str]:
        """Return each element's path segment: its tag and first class or id, with digits masked.

        All classes and the id are kept verbatim where they are needed to distinguish siblings.
        """
        generalized_steps, variants = [], defaultdict(set)
        for element in self.elements:
            step = element.tag
            if element.names:
                step = f"{step}.{DIGITS_PATTERN.sub('*', element.names[0])}"
                variants[element.parent, step].add(element.names)
            generalized_steps.append(step)
        return [
            (
                ".".join([element.tag, *element.names])
                if element.names and len(variants[element.parent, step]) > 1
                else step
            )
            for element, step in zip(self.elements, generalized_steps)
        ]

    def _dropped(self, tree: HtmlTree, boilerplate: frozenset[int]) -> list[bool]:
        """Flag menus, boilerplate (detected by markup or by repetition) and their descendants."""
        chars, prose_chars, links, link_chars = (
            [0] * len(self.elements) for _ in range(4)
        )
        for block in tree.blocks:
            chars[block.element] += len(block.text)
            links[block.element] += block.n_links
            link_chars[block.element] += block.link_chars
            if self.elements[block.element].tag not in HEADING_TAGS:
                prose_chars[block.element] += len(block.text) - block.link_chars
        tags = [element.tag for element in self.elements]
        landmark_tags = {"main", "h1"}.intersection(tags) or {"article"}
        landmarks = [tag in landmark_tags for tag in tags]
        self._add_to_ancestors(chars, prose_chars, links, link_chars, landmarks)

        layout_wrapper = self._frame(tree)
        is_dropped, in_article, in_title = ([False] * len(tags) for _ in range(3))
        for i, element in enumerate(self.elements[1:], 1):
            tag, parent = element.tag, element.parent
            in_article[i] = in_article[parent] or tag in ("article", "main")
            # Boilerplate markup is a false positive on an article wrapper, e.g. a page-wide form.
            wraps_article = i == layout_wrapper or (
                landmarks[i] and 2 * prose_chars[i] > prose_chars[0]
            )
            is_menu = (
                links[i] >= (3 if tag in PARAGRAPH_TAGS else 2)
                and link_chars[i] >= MENU_LINK_SHARE * chars[i]
                and not landmarks[i]
            )
            is_boilerplate = element.is_furniture and not wraps_article
            # Drop the article's own header but keep its headings.
            in_title[i] = in_title[parent] or (
                is_boilerplate
                and in_article[parent]
                and not is_dropped[parent]
                and (tag == "header" or landmarks[i] > 0 and "h1" in landmark_tags)
            )
            is_dropped[i] = not (in_title[i] and tag in HEADING_TAGS) and (
                is_dropped[parent]
                or is_boilerplate
                or is_menu
                or self.paths[i] in boilerplate
            )
        return is_dropped

    def _frame(self, tree: HtmlTree) -> int | None:
        """Find the form or layout wrapping the article when all text is flagged as boilerplate.

        The wrapper must contain other boilerplate and, excluding that, more than half of the
        page's text.
        """
        content_chars = [0] * len(self.elements)
        contains_boilerplate = [False] * len(self.elements)
        for block in tree.blocks:
            content_chars[block.element] += len(block.text) - block.link_chars
        total_chars = sum(content_chars)
        for i in range(len(self.elements) - 1, 0, -1):
            element = self.elements[i]
            contains_boilerplate[element.parent] |= (
                element.is_furniture or contains_boilerplate[i]
            )
            content_chars[element.parent] += (
                0 if element.is_furniture else content_chars[i]
            )
        if content_chars[0]:
            return None
        for i, element in enumerate(self.elements):
            is_candidate = element.tag == "form" or any(
                map(LAYOUT_NAME_PATTERN.search, element.names)
            )
            if (
                is_candidate
                and contains_boilerplate[i]
                and 2 * content_chars[i] > total_chars
            ):
                return i
        return None

    def _scores(self) -> dict[int, float]:
        """Score each container by its non-link text length, discounted by nesting depth."""
        weighted_chars = [0.0] * len(self.elements)
        has_headline = [False] * len(self.elements)
        for block in self.blocks:
            weighted_chars[block.element] += len(block.text) - block.link_chars + 1
        scores = {}
        for i in range(len(self.elements) - 1, 0, -1):
            tag = self.elements[i].tag
            parent = self.elements[i].parent
            has_headline[parent] |= tag == "h1" and weighted_chars[i] > 0
            if tag in WRAPPER_TAGS:
                scores[i] = weighted_chars[i] * (
                    HEADLINE_BONUS if has_headline[i] else 1
                )
            weighted_chars[parent] += weighted_chars[i] * (
                SCORE_INHERITANCE_FACTOR if tag in WRAPPER_TAGS else 1
            )
        return {**scores, 0: weighted_chars[0]}

    def _best(self) -> int:
        """Return the highest-scoring container, or its enclosing ``article`` if it has one."""
        best = max(self.scores, key=lambda i: (self.scores[i], -i))
        return next(
            (i for i in self._lineage(best) if self.elements[i].tag == "article"), best
        )

    def _outer_headline(
        self, is_selected: list[bool], ancestors: list[int]
    ) -> int | None:
        """Find the nearest ``h1`` before a container that has none, if they share a wrapper."""
        headlines = [
            b.element for b in self.blocks if self.elements[b.element].tag == "h1"
        ]
        if any(is_selected[i] for i in headlines):
            return None
        candidates = [
            i
            for i in headlines
            if i < ancestors[0] and self.elements[i].parent in ancestors[1:3]
        ]
        return candidates[-1] if candidates else None

    def _lineage(self, index: int) -> list[int]:
        ancestors = [index]
        while ancestors[-1]:
            ancestors.append(self.elements[ancestors[-1]].parent)
        return ancestors

    def _add_to_ancestors(self, *metrics: list[int]) -> None:
        for i in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[i].parent
            for metric in metrics:
                metric[parent] += metric[i]


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1
