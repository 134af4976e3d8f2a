"""Detect boilerplate by its repetition across a host, when no tag or class identifies it.

Notices and footers have the same text at the same path regardless of the page's subject. Reader
comments are a sequence of similar records at the end of the article, at the same path across pages.
Both are represented by 64-bit fingerprints, and those frequent on a host identify its boilerplate.
"""

from collections.abc import Collection, Iterator
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from stallbook.llm.html_layout import Element, Page, select_best_container

# Maximum length in characters of a comment's first line: the author and an optional date.
_MAX_BYLINE = 60


def subject_hash(page: Page) -> int:
    """Hash the headings, or the full text if there are none, to identify duplicate articles."""
    headings = [
        block for i, block in enumerate(page.blocks) if block and page.is_heading(i)
    ]
    return _hash(*headings or filter(None, page.blocks))


def page_fingerprints(page: Page) -> list[int]:
    """Return distinct fingerprints for the text at each path and for each comment thread path."""
    thread_fingerprints = {
        _thread_fingerprint(thread.path) for thread in _find_comment_threads(page)
    }
    return [
        *(fingerprint for fingerprint, _ in _text_fingerprints(page)),
        *thread_fingerprints,
    ]


def remove_boilerplate(page: Page, boilerplate: Collection[int] | None) -> Page:
    """Remove containers matching a ``boilerplate`` fingerprint in place, and return the page."""
    boilerplate = set(boilerplate or ())
    matched_containers = [
        container
        for fingerprint, containers in (_text_fingerprints(page) if boilerplate else ())
        if fingerprint in boilerplate
        or _thread_fingerprint(containers[0].path) in boilerplate
        for container in containers
    ]
    if matched_containers:
        page.leave_out(matched_containers)
    return page


def _hash(*parts: str) -> int:
    return xxh3_64_intdigest("\n".join(parts)) - (1 << 63)


def _thread_fingerprint(path: str) -> int:
    return _hash(path, "thread")


def _text_fingerprints(page: Page) -> Iterator[tuple[int, list[Element]]]:
    """Fingerprint each path's combined text, so a paragraph shared by articles can't match alone."""
    prefix_sums = list(
        accumulate((_hash(block) if block else 0 for block in page.blocks), initial=0)
    )
    for path, containers in page.by_path().items():
        text_hash = sum(
            prefix_sums[c.last or -1] - prefix_sums[c.first] for c in containers
        )
        if text_hash and all(c.parent and not c.is_content for c in containers):
            yield _hash(path, str(text_hash)), containers


def _find_comment_threads(page: Page) -> Iterator[Element]:
    """Yield labeled containers that end the article and consist of two or more bylined records."""

    def get_block_indices(container: Element) -> list[int]:
        indices = range(len(page.blocks))[container.first : container.last]
        return [index for index in indices if page.blocks[index]]

    def has_byline(indices: list[int]) -> bool:
        has_short_first_line = (
            len(indices) > 1 and len(page.blocks[indices[0]]) <= _MAX_BYLINE
        )
        return has_short_first_line and not page.is_heading(indices[0])

    sibling_groups: dict[tuple[Element, str], list[Element]] = {}
    for container in page.containers:
        if container.label and container.parent.label:
            sibling_groups.setdefault((container.parent, container.path), []).append(
                container
            )
    containers = set(page.containers)
    article_tail = (
        get_block_indices(select_best_container(page.containers))[2:]
        if sibling_groups
        else []
    )
    for (thread, _), siblings in sibling_groups.items():
        if len(siblings) < 2 or thread not in containers or thread.is_content:
            continue
        comments = list(map(get_block_indices, reversed(siblings)))
        block_indices = [index for comment in comments for index in comment]
        if (
            all(map(has_byline, comments))
            and article_tail[-len(block_indices) :] == block_indices
        ):
            if block_indices == get_block_indices(thread):
                yield thread
