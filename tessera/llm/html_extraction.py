"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: the text between two block-level tags. Each block has features from
its ancestors (their tags and the words of their class, id and role) and from its text (length,
closing mark, share of links). The field labels the sequence of blocks as article or not; whether two
neighbours agree also depends on their sharing a parent. It is trained on labelled pages by gradient
ascent on the log-likelihood, and decoded by Viterbi.

Scripts, styles, templates and comments of the markup never become blocks. Character references are
decoded, white space inside a block becomes one space, and blocks are joined by two line feeds. Null,
empty and text-free pages give an empty text. Broken markup is read as far as it goes: an unclosed
element ends with its parent. Pages are taken whole however long they are, and repeated rows each for
themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled_pages import labelled_pages
from tessera.session import ship_package

# Elements that start and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Kinds of places remembered by a task.
REMEMBERED = 50_000
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# A comment, a self-closed drawing, an element whose content is no markup, one whose content is not shown, a declaration, or a tag.
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<svg\b{_ATTRIBUTES}(?<=/)>|<(script|style|textarea|title|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(template|noscript|svg|select|object)\b{_ATTRIBUTES}>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    ancestors: frozenset[str]
    parent: int
    links: int


@lru_cache(maxsize=REMEMBERED)
def _described(above: frozenset[str], tag: str, names: str) -> frozenset[str]:
    return above | {tag} | {f".{name.lower().rstrip('s')}" for name in _NAME.findall(names)}


def _closed(html: str, tag: str) -> dict[int, int]:
    """Where the content of each closed `tag` element starts, and where the element ends."""
    ends, opened = {}, []
    for match in re.finditer(rf"<(/?){tag}\b{_ATTRIBUTES}>", html, re.I):
        if not match[1] and not match[0].endswith("/>"):
            opened.append(match.end())
        elif match[1] and opened:
            ends[opened.pop()] = match.end()
    return ends


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order."""
    out: list[Block] = []
    # Open block-level elements: tag, features with all ancestors', number.
    opened: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    parts: list[str] = []
    links = linked = position = elements = 0

    def close() -> None:
        nonlocal parts, links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, opened[-1][1], opened[-2 if len(opened) > 1 else -1][2], links))
        parts, links = [], 0

    hidden: dict[str, dict[int, int]] = {}
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            part = html[position : match.start()]
            parts.append(part)
            links += len(part) if linked else 0
        position = match.end()
        if match[2]:
            name = match[2].lower()
            if name not in hidden:
                hidden[name] = _closed(html, name)
            # Content of an element that is never closed is read on.
            position = hidden[name].get(position, position)
            continue
        tag = (match[4] or "").lower()
        if tag in BLOCKS:
            close()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            linked = not match[3]
        elif tag in BLOCKS and not match[3] and tag not in VOID:
            if tag == opened[-1][0] and tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option"):
                opened.pop()
            elements += 1
            opened.append((tag, _described(opened[-1][1], tag, " ".join(_NAMES.findall(match[5]))), elements))
        elif tag in BLOCKS and match[3]:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] == tag:
                    del opened[depth:]
                    break
    parts.append(html[position:])
    close()
    return out


def _text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return (
        f"size {min(size.bit_length(), 9)}",
        "closed" if block.text[-1] in ".!?:\"”»" else "open",
        "links" if block.links * 2 > size else "prose",
        "©" if "©" in block.text else "no ©",
    )


class Field(NamedTuple):
    """Weights for "article" against "not": of features, and for agreeing with the block before, by sharing its parent."""

    features: dict[str, float]
    agree: tuple[float, float]


def _scores(page: list[Block], field: Field, known: dict[frozenset[str], float]) -> list[float]:
    weights, out = field.features, []
    if len(known) > REMEMBERED:
        known.clear()
    for block in page:
        if block.ancestors not in known:
            known[block.ancestors] = sum(weights.get(f, 0.0) for f in block.ancestors) + weights[""]
        out.append(known[block.ancestors] + sum(weights.get(f, 0.0) for f in _text_features(block)))
    return out


def decode(page: list[Block], field: Field, known: dict[frozenset[str], float]) -> list[bool]:
    """The likeliest labels of a page's blocks (Viterbi)."""
    back: list[tuple[bool, bool]] = []
    no = yes = 0.0
    before = None
    for block, score in zip(page, _scores(page, field, known)):
        agree = 0.0 if before is None else field.agree[block.parent == before]
        back.append((yes > no + agree, yes + agree >= no))
        no, yes = max(no + agree, yes), max(yes + agree, no) + score
        before = block.parent
    labels, label = [], yes > no
    for choice in reversed(back):
        labels.append(label)
        label = choice[label]
    return labels[::-1]


def _expected(scores: np.ndarray, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pages as rows: the chance of each block being article, and of agreeing with the one before."""
    pages, length = scores.shape
    ahead, behind = np.zeros((length, pages, 2)), np.zeros((length, pages, 2))
    value = np.stack([np.zeros_like(scores), scores], axis=2)

    def passed(x: np.ndarray, bond: np.ndarray) -> np.ndarray:
        return np.logaddexp(x + bond[:, None], x[:, ::-1])

    ahead[0] = value[:, 0]
    for t in range(1, length):
        ahead[t] = passed(ahead[t - 1], agree[:, t]) + value[:, t]
    for t in range(length - 2, -1, -1):
        behind[t] = passed(behind[t + 1] + value[:, t + 1], agree[:, t + 1])
    total = np.logaddexp(*ahead[-1].T)
    article = np.exp(ahead[..., 1] + behind[..., 1] - total).T
    same = np.zeros_like(scores)
    for t in range(1, length):
        both = ahead[t - 1] + value[:, t] + behind[t] + agree[:, t][:, None]
        same[:, t] = np.exp(np.logaddexp(*both.T) - total)
    return article, same


def train(pages: Iterable[str], steps: int = 300, ridge: float = 0.3, text_ridge: float = 30.0) -> Field:
    """Fits the field to pages whose texts start with "+" (article) or "-".

    Features of the text are held down more than those of its place and of its links: articles have short lines too."""
    read = [blocks(page) for page in pages]
    truth = [[b.text[0] == "+" for b in page] for page in read]
    read = [[b._replace(text=b.text[1:]) for b in page] for page in read]
    names = sorted({f for page in read for b in page for f in (*b.ancestors, *_text_features(b), "")})
    place = {name: i for i, name in enumerate(names)}
    shape = (len(read), max(map(len, read)))
    x = np.zeros((*shape, len(names)), dtype=np.float32)
    article, same, parent, inside = np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=int), np.zeros(shape, dtype=bool)
    for p, page in enumerate(read):
        for t, block in enumerate(page):
            inside[p, t] = True
            x[p, t, [place[f] for f in {*block.ancestors, *_text_features(block), ""}]] = 1
            article[p, t] = truth[p][t]
            if t:
                parent[p, t] = block.parent == page[t - 1].parent
                same[p, t] = truth[p][t] == truth[p][t - 1]
    pairs = inside.copy()
    pairs[:, 0] = False
    weights, agree = np.zeros(len(names)), np.zeros(2)
    of_text = {f for page in read for b in page for f in _text_features(b)} - {"links", "prose"}
    hold = np.array([text_ridge if name in of_text else ridge for name in names] + [ridge, ridge])
    pace = np.full(len(names) + 2, 1e-8)
    for _ in range(steps):
        chance, agreed = _expected(np.where(inside, x @ weights, 0.0), np.where(pairs, agree[parent], 0.0))
        off = np.where(inside, article - chance, 0.0)
        bond = np.where(pairs, same - agreed, 0.0)
        slope = np.concatenate([np.tensordot(off, x, 2), [bond[parent == 0].sum(), bond[parent == 1].sum()]])
        slope -= hold * np.concatenate([weights, agree])
        pace += slope**2
        step = 0.5 * slope / np.sqrt(pace)
        weights, agree = weights + step[:-2], agree + step[-2:]
    return Field(dict(zip(names, weights.tolist())), (float(agree[0]), float(agree[1])))


@cache
def default_field() -> Field:
    return train(labelled_pages())


def main_text(html: str | None, field: Field, known: dict[frozenset[str], float] | None = None) -> str:
    page = blocks(html) if html else []
    labels = decode(page, field, {} if known is None else known)
    return "\n\n".join(block.text for block, label in zip(page, labels) if label)


def extract_pages(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Per page: page_id, url, text (the article) and n_chars."""
    ship_package(pages.sparkSession)
    field = field or default_field()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[frozenset[str], float] = {}
        for batch in batches:
            yield pa.array((main_text(html.as_py(), field, known) for html in batch), pa.string())

    text = extract(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
