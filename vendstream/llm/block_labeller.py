"""A bidirectional LSTM that tells a page's article from everything else.

It reads one vector per block - the tags and names around it, its hashed
words, its length and links - and labels every block with the whole page in
view. It is trained on pages laid out at random by ``practice_pages``.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from vendstream.llm.html_blocks import Block
from vendstream.llm.words import word_hashes

PATH_BUCKETS, WORD_BUCKETS = 512, 32
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 4
HIDDEN_UNITS = 16
PRACTICE_PAGES, EPOCHS, SEED = 1200, 6, 7

# Names that page authors give to the parts of a page: the article's own
# containers, and those of everything around it.
ARTICLE_NAMES = ("article", "article-body", "article-content", "body-text", "content", "entry", "entry-content", "main",
                 "main-content", "post", "post-body", "post-content", "story", "story-body", "text")
OTHER_NAMES = {
    "nav": ("nav", "navbar", "navigation", "menu", "main-menu", "breadcrumb", "breadcrumbs", "pagination", "toc", "tabs"),
    "header": ("header", "site-header", "masthead", "top-bar", "banner", "branding", "logo"),
    "footer": ("footer", "site-footer", "bottom", "copyright", "legal", "colophon"),
    "aside": ("sidebar", "side", "widget", "related", "recommended", "trending", "popular", "more-stories", "aside"),
    "notice": ("notice", "cookie", "cookies", "cookie-notice", "consent", "gdpr", "alert", "popup", "modal", "message"),
    "ad": ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "adsbygoogle"),
    "form": ("form", "search", "search-form", "newsletter", "subscribe", "signup", "login", "contact-form"),
    "comments": ("comments", "comment", "comment-list", "commentlist", "replies", "reply", "discussion", "responses",
                 "reader-comments", "disqus"),
    "share": ("share", "social", "social-links", "share-buttons", "follow", "tags", "byline-links"),
}
OWN_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "notice": "dialog",
            "comments": "section", "ad": "ins", "share": "ul"}


@lru_cache(maxsize=1 << 16)
def _path_buckets(path: tuple[str, ...]) -> np.ndarray:
    """The inputs that a tag path sets. A name such as ``comment-list`` also
    counts by its parts; the two innermost tags count once more on their own."""
    tokens = set()
    for depth, element in enumerate(reversed(path)):
        tag, *names = element.split()
        tokens.update((f"<{tag}", *names, *(part for n in names for part in n.replace("_", "-").split("-"))))
        if depth < 2:
            tokens.add(f"{depth}<{tag}")
    return np.array(sorted({zlib.crc32(t.encode()) % PATH_BUCKETS for t in tokens}), np.int64)


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: its path, its words by bucket, its length, links
    and last mark, and a constant. A few words weigh little."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    paths = [_path_buckets(b.path) for b in blocks]
    out[np.repeat(np.arange(len(blocks)), [len(p) for p in paths]), np.concatenate(paths)] = 1
    words, starts = word_hashes(pa.array([b.text for b in blocks]))
    counts = np.diff(starts)
    cell = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, counts) + (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    held = np.bincount(cell, minlength=len(blocks) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    out[:, PATH_BUCKETS:-4] = 0.3 * held / (counts[:, None] + 10)
    out[:, -4:] = [(np.log1p(len(b.text)) / 8, b.linked, b.text[-1] in ".!?", 1) for b in blocks]
    return out


def practice_pages(count: int, rng: np.random.Generator) -> list[tuple[list[Block], list[int]]]:
    """Pages made up for training: an article in one of many containers
    between random other parts, some of them inside the article."""
    vocabulary = np.array([w.tobytes().decode() for w in rng.integers(97, 123, (4000, 5), np.uint8)])

    def text(low: int, high: int) -> str:
        rng.shuffle(vocabulary[:50])
        # Some texts repeat a few words or marks, as lists and tables do.
        words = rng.choice(vocabulary[:5 if rng.random() < 0.2 else None], int(rng.integers(low, high)))
        return " ".join(words) + ("." if rng.random() < 0.7 else "")

    def pick(names) -> str:
        return names[rng.integers(len(names))]

    def named(tag: str, names) -> str:
        return f"{tag} {pick(names)}" if rng.random() < 0.8 else tag

    def other(around: tuple[str, ...]) -> list[Block]:
        kind = pick(list(OTHER_NAMES))
        tag = OWN_TAGS[kind] if rng.random() < 0.5 else pick(("div", "section", "div", "td"))
        own = tag in ("nav", "header", "footer", "aside", "form", "dialog")
        outer = (*around, named(tag, OTHER_NAMES[kind]) if own else f"{tag} {pick(OTHER_NAMES[kind])}")
        inner = pick(((), ("ul", "li"), ("p",), ("div",), ("div", "p"), ("h3",), ("ol", "li", "p"), ("article", "p")))
        links = kind in ("nav", "share") or rng.random() < 0.3
        most = 60 if kind in ("comments", "notice", "ad", "aside", "footer") else 8
        return [Block((*outer, *inner), text(1, most), float(links)) for _ in range(rng.integers(1, 7))]

    pages = []
    for _ in range(count):
        body = ("html", "body")
        if rng.random() < 0.4:
            body = (*body, pick(("div wrapper", "div page", "div container", "main", "div site", "div")))
        page = [(b, 0) for _ in range(rng.integers(0, 4)) for b in other(body)]
        main = pick(("article", "article", "main", "div", "section", "td"))
        inside = (*body, named(main, ARTICLE_NAMES) if main in ("article", "main") else f"{main} {pick(ARTICLE_NAMES)}")
        if rng.random() < 0.3:
            inside = (*inside, f"div {pick(ARTICLE_NAMES)}")
        head = ("header",) if rng.random() < 0.2 else ()
        if rng.random() < 0.8:
            page.append((Block((*inside, *head, pick(("h1", "h1", "h2"))), text(1, 15), 0.0), 1))
        for _ in range(rng.integers(1, 14)):
            leaf = pick((("p",),) * 9 + (("h2",), ("h3",), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("pre",), (),
                                         ("table", "tr", "td"), ("figure", "figcaption"), ("div",), ("div", "p")))
            page.append((Block((*inside, *leaf), text(1, 4 if rng.random() < 0.25 else 90),
                               float(rng.random() < 0.1) * rng.random()), 1))
            if rng.random() < 0.05:
                page += [(b, 0) for b in other(inside)]
        page += [(b, 0) for _ in range(rng.integers(0, 4)) for b in other(body)]
        pages.append(([b for b, _ in page], [y for _, y in page]))
    return pages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(x: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """One direction over (steps, pages, inputs): the states and what the
    backward pass needs. Padding is all zeros and leaves the state as it is."""
    steps, pages, _ = x.shape
    gates_in, live = x @ w["in" + side], x[:, :, -1:]
    h = c = np.zeros((pages, HIDDEN_UNITS), np.float32)
    states, trail = np.zeros((steps, pages, HIDDEN_UNITS), np.float32), []
    for t in range(steps):
        gates = gates_in[t] + h @ w["re" + side]
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN_UNITS]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN_UNITS:])
        fresh = f * c + i * g
        trail.append((h, c, i, f, o, g, fresh))
        on = live[t]
        c = on * fresh + (1 - on) * c
        h = on * o * np.tanh(fresh) + (1 - on) * h
        states[t] = h
    return states, trail


def _back(x: np.ndarray, w: dict, side: str, trail: list, d_states: np.ndarray, grads: dict) -> None:
    d_h = d_c = np.zeros_like(d_states[0])
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, fresh = trail[t]
        on, squashed = x[t, :, -1:], np.tanh(fresh)
        d_h = d_h + d_states[t]
        d_fresh = on * (d_h * o * (1 - squashed ** 2) + d_c)
        d_gates[t] = np.concatenate((d_fresh * g * i * (1 - i), d_fresh * c * f * (1 - f),
                                     on * d_h * squashed * o * (1 - o), d_fresh * i * (1 - g ** 2)), axis=1)
        grads["re" + side] += h.T @ d_gates[t]
        d_h = d_gates[t] @ w["re" + side].T + (1 - on) * d_h
        d_c = d_fresh * f + (1 - on) * d_c
    grads["in" + side] += np.tensordot(x, d_gates, ((0, 1), (0, 1)))


def _scores(x: np.ndarray, w: dict) -> tuple[np.ndarray, tuple]:
    ahead, trail_a = _run(x, w, "_ahead")
    back, trail_b = _run(x[::-1], w, "_back")
    states = np.concatenate((ahead, back[::-1], x[:, :, -1:]), axis=2)
    return states @ w["out"], (states, trail_a, trail_b)


def _padded(pages: list[np.ndarray]) -> np.ndarray:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    for n, page in enumerate(pages):
        x[:len(page), n] = page
    return x


def train(pages: int = PRACTICE_PAGES, epochs: int = EPOCHS, seed: int = SEED) -> dict[str, np.ndarray]:
    """Fit the weights with Adam; the same arguments give the same weights."""
    rng = np.random.default_rng(seed)
    shapes = {"in_ahead": (INPUTS, 4 * HIDDEN_UNITS), "re_ahead": (HIDDEN_UNITS, 4 * HIDDEN_UNITS),
              "in_back": (INPUTS, 4 * HIDDEN_UNITS), "re_back": (HIDDEN_UNITS, 4 * HIDDEN_UNITS),
              "out": (2 * HIDDEN_UNITS + 1,)}
    w = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    practice = [(vectors(p), np.array(y, np.float32)) for p, y in practice_pages(pages, rng)]
    practice.sort(key=lambda p: len(p[1]))
    lots, step = [practice[a:a + 32] for a in range(0, len(practice), 32)], 0
    for _ in range(epochs):
        for k in rng.permutation(len(lots)):
            x, y = _padded([v for v, _ in lots[k]]), _padded_labels([y for _, y in lots[k]])
            scores, (states, trail_a, trail_b) = _scores(x, w)
            d_scores = (_sigmoid(scores) - y) * x[:, :, -1] / x[:, :, -1].sum()
            grads = {name: np.zeros_like(v) for name, v in w.items()}
            grads["out"] = np.tensordot(states, d_scores, ((0, 1), (0, 1)))
            d_states = d_scores[:, :, None] * w["out"]
            _back(x, w, "_ahead", trail_a, d_states[:, :, :HIDDEN_UNITS], grads)
            _back(x[::-1], w, "_back", trail_b, d_states[::-1, :, HIDDEN_UNITS:-1], grads)
            step += 1
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                w[name] -= 0.01 * (mean[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return w


def _padded_labels(labels: list[np.ndarray]) -> np.ndarray:
    y = np.zeros((max(map(len, labels)), len(labels)), np.float32)
    for n, own in enumerate(labels):
        y[:len(own), n] = own
    return y


def label(pages: list[list[Block]], weights: dict[str, np.ndarray], at_once: int = 8192) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article. Pages of
    like length run together, up to ``at_once`` blocks or one page."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((n for n in range(len(pages)) if pages[n]), key=lambda n: len(pages[n]))
    while order:
        lot = order[-max(1, at_once // len(pages[order[-1]])):]
        del order[-len(lot):]
        rows = vectors([b for n in lot for b in pages[n]])
        ends = np.cumsum([len(pages[n]) for n in lot])
        scores, _ = _scores(_padded(np.split(rows, ends[:-1])), weights)
        for k, n in enumerate(lot):
            out[n] = scores[:len(pages[n]), k] > 0
    return out
