"""Main text of web pages by a recurrent labeller of their blocks.

A page is a sequence of leaf blocks. Each block is a vector of its tag path, its
hashed words and its size; a bidirectional LSTM in numpy reads the whole page and
labels every block as article text or not. The labeller is trained on pages that
``training_page`` makes up with known labels.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices

#: A comment, an element without readable text, a tag (a quote opens a value only after "="), other markup or text.
#: No part is read twice, so broken markup takes no longer than any other.
PIECE = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(script|style|template|title|textarea|svg)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)"
                   r"|<(/?)([a-z][a-z0-9]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]+|<")
NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
INLINE = set("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of their own kind: what they end, and what keeps an outer one open.
_BOXES = set("div section article aside main header footer nav form blockquote table ul ol li dl dd td th".split())
ENDS = {"p": ({"p"}, _BOXES), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: What a select can hold; any other block ends one that was left open.
IN_SELECT = set("option optgroup hr".split())
#: Parts of a page that end a noscript left open.
SECTIONS = set("article main section header nav footer aside h1".split())
PATH, WORDS, HIDDEN, PAGES, EPOCHS = 256, 32, 16, 800, 10


class _Open:
    """The elements open at a place of a page, with the number of times each tag and name occurs among them."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, list[str]]] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()

    def add(self, tag: str, names: list[str]) -> None:
        self.stack.append((tag, names))
        self.tags[tag] += 1
        self.names.update(names)

    def end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost element among ``tags`` and all inside it, unless one of ``within`` lies between."""
        if any(self.tags[t] for t in tags):
            at = next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] in tags or self.stack[i][0] in within)
            if self.stack[at][0] in tags:
                for tag, names in self.stack[at:]:
                    self.tags[tag] -= 1
                    self.names.subtract(names)
                del self.stack[at:]


def blocks(page: str | None) -> list[tuple[str, tuple[str, ...]]]:
    """(text, tags and class names above it) of every leaf block in page order."""
    found, above, text = [], _Open(), []

    def end() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((words, tuple(n for n, times in above.names.items() if times)))
        text.clear()

    for m in PIECE.finditer(page or ""):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        if tag not in INLINE:
            end()
        if m[2]:
            above.end({tag})
        # A head holds no text besides its title, and its end tag may be missing.
        elif tag not in VOID and tag != "head":
            if tag not in INLINE | IN_SELECT:
                above.end({"select"})
            if tag in SECTIONS:
                above.end({"noscript"})
            if tag in ENDS:
                above.end(*ENDS[tag])
            names = [w.lower() for n in NAMES.finditer(m[4] or "") for w in re.findall(r"[A-Za-z]+", n[1] or n[2] or n[3] or "")]
            above.add(tag, [tag, *("." + w for w in names)] if tag not in INLINE else ["a"] if tag == "a" else [])
    end()
    return found


def vectors(page: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    out = np.zeros((len(page), PATH + WORDS + 2), dtype=np.float32)
    for row, (text, path) in zip(out, page):
        for name in path:
            row[zlib.crc32(name.encode()) % PATH] = 1
        words = text.lower().split()
        for w in words:
            row[PATH + zlib.crc32(w.encode()) % WORDS] += 1 / len(words)
        row[-2:] = np.log1p(len(words)) / 5, 1
    return out


def training_page(draw: random.Random) -> tuple[str, list[int]]:
    """A made-up page and the label of each of its blocks, 1 for article text."""
    word = lambda: "".join(draw.choice("bcdfghlmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    text = lambda a, b: " ".join(word() for _ in range(draw.randint(a, b))).capitalize() + "."
    parts, labels = [], []

    def add(block: str, *kinds: int) -> None:
        parts.append(block)
        labels.extend(kinds)

    def junk(kind: str) -> None:
        n = draw.randint(1, 6)
        if kind == "menu":
            items = "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(n))
            name = draw.choice(["<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="navigation">{}</div>', "<header>{}</header>"])
            add(name.format(f"<ul>{items}</ul>"), *[0] * n)
        elif kind == "comments":
            open_ = draw.choice(['<div class="comments">', '<section id="comments">', '<div class="comment">'])
            add(open_ + "".join(f"<p>{text(3, 40)}</p>" for _ in range(n)) + f"</{open_[1:].split()[0]}>", *[0] * n)
        elif kind == "form":
            options = "".join(f"<option>{word()}</option>" for _ in range(n))
            select, tag = f"<select>{options}</select>", draw.choice(["form", "form", "div"])
            add(f"<{tag}><label>{word()}</label>{select}<input name=q><button>{word()}</button></{tag}>", *[0] * (n + 2))
        else:
            name = {"ad": ['div class="ad"', 'div class="ads banner"', 'div class="sponsored"', 'div class="promo"'],
                    "side": ["aside", 'div class="sidebar"', 'div class="related"', 'div id="sidebar"'],
                    "notice": ['div class="cookie notice"', 'div id="consent"', 'div class="newsletter"', 'div role="alert"', "noscript"],
                    "footer": ["footer", 'div class="footer"', 'div id="copyright"']}[kind]
            name = draw.choice(name)
            inner = draw.choice(["{}", "<p>{}</p>"]).format(("&copy; " if kind == "footer" else "") + text(2, 30))
            add(f"<{name}>{inner}</{name.split()[0]}>", 0)

    for kind in ("notice", "menu", "ad", "side"):
        if draw.random() < 0.6:
            junk(kind)
    open_ = draw.choice(["article", "article", "main", 'div class="content"', 'div class="post"', 'div id="article"', 'div class="entry text"'])
    add(f"<{open_}><h1>{text(1, 12)}</h1>", 1)
    for _ in range(draw.randint(1, 14)):
        kind = draw.random()
        if kind < 0.08:
            junk(draw.choice(["ad", "notice", "side", "form"]))
        elif kind < 0.16:
            add(f"<h2>{text(1, 6)}</h2>", 1)
        elif kind < 0.24:
            add(f"<ul><li>{text(1, 20)}</li><li>{text(1, 20)}</li></ul>", 1, 1)
        elif kind < 0.34:
            add(f"<p><b>{text(1, 20)}<br>{text(1, 30)}", 1, 1)
        else:
            add(f"<p>{text(1, 80)}</p>", 1)
    add(f"</{open_.split()[0]}>")
    for kind in ("comments", "side", "form", "ad", "menu", "footer"):
        if draw.random() < 0.6:
            junk(kind)
    return f"<html><body>{''.join(parts)}</body></html>", labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states of one direction; ``x`` is (steps, pages, features)."""
    steps, pages, n = x.shape
    h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
    seen, out = [], np.zeros((steps, pages, HIDDEN), dtype=np.float32)
    given = x @ weights[:n]
    for t in range(steps):
        z = given[t] + h @ weights[n:]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
        new = (f * c + i * g) * m
        if keep:
            seen.append((h, c, i, f, o, g, np.tanh(new), m))
        c, h = new, o * np.tanh(new) * m
        out[t] = h
    return out, seen


def _lstm_gradient(x: np.ndarray, seen: list, weights: np.ndarray, d_out: np.ndarray) -> np.ndarray:
    n, gradient = x.shape[2], np.zeros_like(weights)
    d_h = d_c = np.zeros_like(d_out[0])
    for t in range(len(seen) - 1, -1, -1):
        h, c, i, f, o, g, squashed, m = seen[t]
        d_h = (d_h + d_out[t]) * m
        d_c = (d_c + d_h * o * (1 - squashed ** 2)) * m
        d_z = np.hstack([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g ** 2)])
        gradient[:n] += x[t].T @ d_z
        gradient[n:] += h.T @ d_z
        d_h, d_c = d_z @ weights[n:].T, d_c * f
    return gradient


class BlockLabeller:
    """Bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 7):
        draw, n = np.random.default_rng(seed), PATH + WORDS + 2
        shapes = [(n + HIDDEN, 4 * HIDDEN), (n + HIDDEN, 4 * HIDDEN), (2 * HIDDEN + n, 1)]
        self.weights = [draw.normal(0, 0.1, s).astype(np.float32) for s in shapes]

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), PATH + WORDS + 2), dtype=np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        return x, (x[:, :, -1] > 0).astype(np.float32)

    def _forward(self, x, mask, keep=False):
        ahead, seen = _lstm(x, mask, self.weights[0], keep)
        back, seen_back = _lstm(x[::-1], mask[::-1], self.weights[1], keep)
        joined = np.concatenate([ahead, back[::-1], x], axis=2)
        return _sigmoid(joined @ self.weights[2])[:, :, 0], joined, seen, seen_back

    def fit(self, pages: list[np.ndarray], labels: list[list[int]], seed: int = 7) -> "BlockLabeller":
        """Adam on the cross entropy of all blocks."""
        draw, step = np.random.default_rng(seed), 0
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for epoch in range(EPOCHS):
            rate = 0.01 * (1 - epoch / EPOCHS)
            for rows in np.array_split(draw.permutation(len(pages)), max(1, len(pages) // 16)):
                x, mask = self._batch([pages[r] for r in rows])
                # The words of some blocks are hidden, so that the tag path and the context must do as well.
                x[:, :, PATH:-1] *= draw.random(mask.shape)[:, :, None] < 0.5
                y = np.zeros_like(mask)
                for k, r in enumerate(rows):
                    y[:len(labels[r]), k] = labels[r]
                score, joined, seen, seen_back = self._forward(x, mask, keep=True)
                error = ((score - y) * mask / mask.sum())[:, :, None]
                d_joined = error @ self.weights[2].T
                gradients = [_lstm_gradient(x, seen, self.weights[0], d_joined[:, :, :HIDDEN]),
                             _lstm_gradient(x[::-1], seen_back, self.weights[1], d_joined[::-1, :, HIDDEN:2 * HIDDEN]),
                             np.einsum("tpn,tpk->nk", joined, error)]
                step += 1
                for w, g, a, b in zip(self.weights, gradients, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being article text for every block of every page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            # Pages of like length go together, about 8,000 blocks at a time.
            group = order[-max(1, 8_000 // len(pages[order[-1]])):]
            del order[-len(group):]
            score = self._forward(*self._batch([pages[k] for k in group]))[0]
            for column, k in enumerate(group):
                out[k] = score[:len(pages[k]), column]
        return out


def trained_labeller(seed: int = 7) -> BlockLabeller:
    draw = random.Random(seed)
    made = [training_page(draw) for _ in range(PAGES)]
    return BlockLabeller(seed).fit([vectors(blocks(page)) for page, _ in made], [labels for _, labels in made])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a null or empty page, or one without an article, has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [blocks(p) for p in part["html"].to_pylist()]
                scores = shared.value.label([vectors(p) for p in found])
                texts = ["\n".join(t for (t, _), s in zip(page, score) if s >= 0.5) for page, score in zip(found, scores)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
