"""Main text extraction from web pages, using a vote among the pages of each host.

In isolation, a page with a short article and long comments is easy to extract incorrectly. However, a host
builds its pages from a few templates. Each page therefore scores its containers and votes for the tag and class
path of the best one. A second pass extracts each page's text at the path that its host's pages agree on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    unhex,
)

from gapsmith.functions.columns import named_exprs
from gapsmith.llm.batches import slice_batches
from gapsmith.llm.page_outline import Box, BoilerplateSignal, Outline, OutlineParser
from gapsmith.llm.texts import sanitized_text
from gapsmith.scaling.skew import lookup
from gapsmith.scaling.workspace import store

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_CANDIDATES_TYPE = pa.list_(pa.struct({"path": pa.string(), "has_prose": pa.bool_()}))
_MIN_VOTES = 2
_PARENT_SCORE_WEIGHT = 0.5
_PROSE_PER_MENU_LINK = 3
_SUSPECT_SCORE_WEIGHT = 0.25
"""Score multiplier for a container that is named like boilerplate but shows signs of being the article."""
_MAX_UNHASHED_PATH_LENGTH = 200
"""Longer paths are replaced by their digest before being extended, so they stay short and distinct at any depth."""


def learn_host_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return every `host, path` where at least `min_votes` pages (`url, html`) have their article.

    `sureness` is the path's smoothed win rate on the pages that contain it, so the article of a rare template
    outranks a wrapper shared by all templates. `rarely_empty` is true if the path has prose on more than 90%
    of its pages, and `mostly_loses` is true if it won on fewer than half of the pages where it has prose.
    """
    return _aggregate_votes(_collect_page_votes(pages), min_votes)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text of each page (`page_id, url, html`), returning `page_id, url, text, path`.

    `paths` is the output of `learn_host_paths` and is learned from `pages` by default. The text excludes menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles and comments. Character references are
    decoded. Each block, which a `br` also ends, becomes one line with whitespace collapsed. Ties between
    containers go to the first.

    A page uses the host path with the highest `sureness` among those where it has prose. Ties go to the page's
    own best path, then to the first by name. A page with no host or no such path falls back to its own best
    container. An empty container is selected only if its path is `rarely_empty` and the page's own best path
    `mostly_loses`, as is typical of comment sections.

    Null or empty HTML gives empty text, and HTML of any length or depth is parsed in full. Null ids and duplicate
    rows are preserved, and every row votes. Other columns are ignored, and empty input gives empty output.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = OutlineParser()
        for batch in slice_batches(batches, "html"):
            outlines = map(parser.read, batch["html"].to_pylist())
            texts, selected_paths = zip(
                *map(_select_main_text, outlines, batch["path"].to_pylist())
            )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts, selected_paths],
                ["page_id", "url", "text", "path"],
            )

    page_votes = store(_collect_page_votes(pages))
    paths = store(_aggregate_votes(page_votes) if paths is None else paths)
    rows = pages.select(
        "page_id", "url", _host(), _page_digest(), sanitized_text("html")
    )
    rows = lookup(
        rows, store(_find_path_overrides(page_votes, paths)), ["host", "digest"]
    ).drop("host", "digest")
    return rows.mapInArrow(
        extract_batches,
        f"{rows.select('page_id', 'url').schema.toDDL()}, text string, path string",
    )


class _Container(NamedTuple):
    box: Box
    path: str
    score: float


def _host() -> Column:
    return nullif(
        lower(regexp_extract(sanitized_text("url"), _HOST_PATTERN, 1)), lit("")
    ).alias("host")


def _page_digest() -> Column:
    """Hash the HTML to identify a page within its host, since page ids may be null or duplicated."""
    return unhex(sha2(sanitized_text("html"), 256)).alias("digest")


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    """Return the `digest`, container paths (`candidates`) and best path (`vote`) of each page that has a `host`."""

    def compute_vote(outline: Outline) -> tuple[str, list[tuple[str, bool]]]:
        containers = _score_containers(outline)[0]
        paths_with_prose = {
            container.path for container in containers if container.score
        }
        candidates = {
            container.path: container.path in paths_with_prose
            for container in containers
        }
        return max(containers, key=lambda container: container.score).path, list(
            candidates.items()
        )

    def add_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = OutlineParser()
        for batch in slice_batches(batches, "html"):
            votes, candidates = zip(
                *(compute_vote(parser.read(html)) for html in batch["html"].to_pylist())
            )
            batch = batch.drop_columns("html").append_column(
                "vote", pa.array(votes, pa.string())
            )
            yield batch.append_column(
                "candidates", pa.array(candidates, _CANDIDATES_TYPE)
            )

    pages_with_host = pages.select(
        _host(), _page_digest(), sanitized_text("html")
    ).filter("host IS NOT NULL")
    schema = "host string, digest binary, vote string, candidates array<struct<path:string,has_prose:boolean>>"
    return pages_with_host.mapInArrow(add_votes, schema)


def _aggregate_votes(page_votes: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    count_exprs = named_exprs(
        votes="count_if(has_prose AND path = vote)",
        filled="count_if(has_prose)",
        pages="count(*)",
    )
    path_counts = (
        page_votes.select("host", "vote", inline("candidates"))
        .groupBy("host", "path")
        .agg(*count_exprs)
    )
    metric_exprs = named_exprs(
        sureness="votes / (pages + 2)",
        rarely_empty="10 * filled > 9 * pages",
        mostly_loses="2 * votes < filled",
    )
    return path_counts.filter(f"votes >= {min_votes}").select(
        "host", "path", *metric_exprs
    )


def _find_path_overrides(page_votes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return `host, digest, path` for pages whose selected host path differs from their own vote."""
    candidates = page_votes.select("host", "digest", "vote", inline("candidates"))
    matched = lookup(candidates, paths, ["host", "path"], "inner")
    sort_key = "struct(-sureness, path != vote, path)"
    best_with_prose = f"min(if(has_prose, {sort_key}, NULL))"
    best_allowing_empty = f"min(if(has_prose OR rarely_empty, {sort_key}, NULL))"
    best_path = named_exprs(
        path=f"if(any(path = vote AND mostly_loses), {best_allowing_empty}, {best_with_prose}).path"
    )
    return (
        matched.groupBy("host", "digest", "vote")
        .agg(*best_path)
        .filter("path != vote")
        .drop("vote")
    )


def _select_main_text(outline: Outline, path: str | None) -> tuple[str, str]:
    containers, excluded = _score_containers(outline)
    best = max(
        (container for container in containers if path in (None, container.path)),
        key=lambda c: c.score,
    )

    # An article may be split across several containers with the same path and label.
    selected = {best.box}
    if best.box.traits.label or best.box.traits.tag == "section":
        selected |= {
            box
            for box, box_path, _ in containers
            if box_path == best.path and box.traits.label == best.box.traits.label
        }
    for box in outline.boxes:
        if box.parent in selected and box not in excluded:
            selected.add(box)
    return "\n".join(text for box, text in outline.blocks if box in selected), best.path


def _score_containers(outline: Outline) -> tuple[list[_Container], set[Box]]:
    """Return the scored containers and the boxes to exclude from their ancestors' text.

    A container's score is its own prose length plus half that of its nested containers, boosted by content signals.
    """
    boilerplate, suspect = _find_boilerplate(outline)
    root, *boxes = (box for box in outline.boxes if box not in boilerplate)
    paths = {root: root.traits.step}
    weights = {root: 1.0}
    n_blocks = Counter(box for box, _ in outline.blocks)
    for box in boxes:
        path = f"{paths[box.parent]}>{box.traits.step}"
        paths[box] = (
            path
            if len(path) <= _MAX_UNHASHED_PATH_LENGTH
            else blake2b(path.encode(), digest_size=16).hexdigest()
        )
        weights[box] = _SUSPECT_SCORE_WEIGHT if box in suspect else weights[box.parent]

    prose_scores = {box: float(box.prose_chars) for box in paths}
    for box in reversed(boxes):
        is_paragraph = box.traits.step == "div" and n_blocks[box] == 1
        if box not in suspect:
            prose_scores[box.parent] += prose_scores[box] * (
                _PARENT_SCORE_WEIGHT if box.is_container and not is_paragraph else 1
            )

    def content_boost(box: Box) -> float:
        if box.traits.tag == "article":
            return 4
        return (
            1
            + 0.4 * (box.traits.content or box.traits.main)
            + 0.5 * (box.has_headline and box is not root)
        )

    scored = [
        _Container(
            box, paths[box], prose_scores[box] * content_boost(box) * weights[box]
        )
        for box in paths
        if box.is_container
    ]
    return scored, boilerplate | suspect


def _find_boilerplate(outline: Outline) -> tuple[set[Box], set[Box]]:
    """Return the boilerplate boxes (flagged boxes, menus and their descendants) and the suspect boxes.

    Boilerplate signals are ignored on wrappers: a box containing `main`, or an `article`, `div` or `form` containing
    the headline and most of the prose. A flagged container is only suspect if it is also named as content, or if
    its signal is just a hint and it contains an article.
    """
    prose_chars = {box: box.prose_chars for box in outline.boxes}
    link_counts = {box: box.links for box in outline.boxes}
    main_ancestors = {box for box in outline.boxes if box.traits.main}
    headline_ancestors = {box for box in outline.boxes if box.has_headline}
    article_ancestors = {
        box
        for box in outline.boxes
        if box.traits.tag == "article" and box.mark < BoilerplateSignal.NAME
    }
    root, *boxes = outline.boxes
    for box in reversed(boxes):
        prose_chars[box.parent] += prose_chars[box]
        link_counts[box.parent] += link_counts[box]
        for ancestors in (main_ancestors, headline_ancestors, article_ancestors):
            if box in ancestors:
                ancestors.add(box.parent)

    boilerplate, suspect = set(), set()
    for box in boxes:
        contains_article = (
            box in headline_ancestors and 2 * prose_chars[box] > prose_chars[root]
        )
        is_wrapper = (
            box in main_ancestors
            or contains_article
            and box.traits.tag in ("article", "div", "form")
        )
        is_list_in_text = box.traits.tag in ("dl", "ol", "table", "ul") and (
            box.in_article or box.follows_prose
        )
        is_menu = (
            link_counts[box] >= 3
            and prose_chars[box] <= _PROSE_PER_MENU_LINK * box.links
            and not is_list_in_text
        )
        has_content_signal = (
            box.traits.content
            or box.mark == BoilerplateSignal.HINT
            and box in article_ancestors
        )
        if box.parent in boilerplate:
            boilerplate.add(box)
        elif (box.mark or is_menu) and not is_wrapper:
            is_suspect = (
                has_content_signal
                and box.is_container
                and box.mark < BoilerplateSignal.KIND
                and not is_menu
            )
            (suspect if is_suspect else boilerplate).add(box)
    return boilerplate, suspect
