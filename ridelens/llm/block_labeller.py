"""Tell a page's main text from everything around it with a small recurrent network.

A bidirectional LSTM in numpy reads the blocks of a page in order, each as the
hashed names of the elements around it, its hashed words and a few figures,
and gives every block a probability in view of the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np

from ridelens.llm.html_blocks import Block

NAMES, WORDS, HIDDEN = 512, 256, 16
FIGURES = 4
INPUTS = NAMES + WORDS + FIGURES
WORD = re.compile(r"\w+")

# How pages commonly name what surrounds their main text, and the main text itself; each entry is one element.
AROUND = """nav|nav .menu|ul .menu|div .navigation|div .navbar|div .breadcrumb|ol .breadcrumbs|header|header .site .header|div .header|div .masthead
div .topbar|footer|footer .site .footer|div .footer|aside|aside .sidebar|div .sidebar|div .widget|div .related|div .recommended|div .share|div .social
div .cookie|div .cookie .notice|div .consent|div .notice|div .banner|div .alert|div .popup|div .modal|div .ad|div .ads|div .advert|div .advertisement
div .sponsored|div .promo|ins .adsbygoogle|form|form .search|form .newsletter|div .subscribe|div .signup|div .login|section .comments|div .comments
div .comment|ul .comment .list|ol .commentlist|div .disqus .thread|div .respond|div .tags|div .pagination|div .copyright|dialog|menu""".replace("\n", "|").split("|")
MAIN = """article|article .post|main|main .content|div .content|div .main .content|div .article|div .article .body|div .post .body|div .entry .content
div .story|div .text|section .article|div .page .content|td .content|div .blog .post""".replace("\n", "|").split("|")
INSIDE_MAIN = "p|p|p|p|p|h1|h2|h3|ul li|ol li|blockquote|pre|table tr td|figure figcaption|header h1|section p|div|div p".split("|")
INSIDE_AROUND = "p|div|ul li|ul li|li|span|h3|h4|section|div div".split("|")


def slots(tokens: Iterable[str], size: int) -> list[int]:
    return [crc32(x.encode()) % size for x in tokens]


@lru_cache(1 << 16)
def path_slots(path: tuple[str, ...]) -> list[int]:
    return slots(path, NAMES)


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    words = [WORD.findall(block.text.lower()) for block in blocks]
    counts = np.array([len(x) for x in words], np.int64)
    at = np.repeat(np.arange(len(blocks)) * WORDS, counts) + np.array(slots(chain.from_iterable(words), WORDS), np.int64)
    out = np.zeros((len(blocks), INPUTS), np.float32)
    out[:, NAMES : NAMES + WORDS] = np.bincount(at, minlength=len(blocks) * WORDS).reshape(-1, WORDS) / np.maximum(counts, 1)[:, None]
    for row, block in zip(out, blocks, strict=True):
        row[path_slots(block.path)] = 1
    ends = [(block.linked / len(block.text), block.text[-1] in ".!?\"'”»") for block in blocks]
    out[:, -FIGURES] = 1
    out[:, 1 - FIGURES] = np.log1p(counts) / 5
    out[:, 2 - FIGURES :] = np.array(ends, np.float32).reshape(-1, 2)
    return out


def made_up_pages(texts: list[str], count: int, rng: np.random.Generator) -> list[tuple[list[Block], np.ndarray]]:
    """Pages put together from known parts, with the answer for every block.

    The words come from ``texts`` for both kinds of block, so that names,
    order and shape have to tell them apart.
    """
    pick = lambda options: options[rng.integers(len(options))]

    def blocks(outer: str, inner: list[str], number: int, length: int, links: float) -> list[Block]:
        out = []
        for _ in range(number):
            words = pick(texts).split()[: max(1, int(rng.exponential(length)))] or ["x"]
            text = " ".join(words)
            path = tuple(dict.fromkeys(("html", "body", *outer.split(), *pick(inner).split())))
            out.append(Block(text, path, len(text) if rng.random() < links else 0))
        return out

    pages = []
    for _ in range(count):
        page, answers = [], []

        def add(new: list[Block], answer: int, page=page, answers=answers) -> None:
            page.extend(new)
            answers.extend([answer] * len(new))

        wrap = pick(["", "", "div", "div .wrapper", "div .container", "main"])
        main = f"{wrap} {pick(MAIN)}"
        for _ in range(rng.integers(0, 4)):
            add(blocks(f"{wrap} {pick(AROUND)}", INSIDE_AROUND, rng.integers(1, 7), 6, 0.6), 0)
        for part in range(rng.integers(1, 4)):
            if part:  # adverts, forms and the like also stand inside the main element
                add(blocks(f"{main} {pick(AROUND[10:])}", INSIDE_AROUND, rng.integers(1, 4), 12, 0.3), 0)
            add(blocks(main, INSIDE_MAIN, rng.integers(1, 8), 40, 0.03), 1)
        for _ in range(rng.integers(0, 4)):
            inside = main if rng.random() < 0.3 else wrap
            add(blocks(f"{inside} {pick(AROUND)}", INSIDE_AROUND, rng.integers(1, 6), 12, 0.4), 0)
        pages.append((page, np.array(answers, np.float32)))
    return pages


class Labeller:
    """The network. Weights: inputs to features, two LSTMs over the features, and the output."""

    def __init__(self, rng: np.random.Generator):
        scale = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"inputs": scale(INPUTS, HIDDEN) * 4, "out": scale(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights[way] = scale(2 * HIDDEN, 4 * HIDDEN)
            self.weights[way + "_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def run(self, features: np.ndarray, lengths: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM over (page, block, feature), and what learning needs of each step."""
        pages, steps, _ = features.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out, tape = np.zeros((pages, steps, HIDDEN), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            there = (t < lengths)[:, None]
            joined = np.concatenate([features[:, t], h], axis=1)
            gates = joined @ self.weights[way] + self.weights[way + "_bias"]
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN])), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            tape.append((t, joined, i, f, o, g, c, new, there))
            c = np.where(there, new, c)
            h = np.where(there, o * np.tanh(new), h)
            out[:, t] = h
        return out, tape

    def probabilities(self, inputs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        features = np.tanh(inputs @ self.weights["inputs"])
        ahead, back = (self.run(features, lengths, way) for way in "fb")
        both = np.concatenate([ahead[0], back[0]], axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["out_bias"])[..., 0])), (features, both, ahead[1], back[1])

    def gradients(self, inputs: np.ndarray, lengths: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all blocks."""
        found, (features, both, *tapes) = self.probabilities(inputs, lengths)
        inside = np.arange(inputs.shape[1]) < lengths[:, None]
        error = ((found - answers) * inside / inside.sum())[..., None].astype(np.float32)
        out = {"out": np.einsum("pth,pto->ho", both, error), "out_bias": error.sum(axis=(0, 1))}
        to_states, to_features = error @ self.weights["out"].T, np.zeros_like(features)
        for way, tape, part in zip("fb", tapes, np.split(to_states, 2, axis=2), strict=True):
            out[way], out[way + "_bias"] = np.zeros_like(self.weights[way]), np.zeros(4 * HIDDEN, np.float32)
            dh = dc = np.zeros((len(inputs), HIDDEN), np.float32)
            for t, joined, i, f, o, g, c, new, there in reversed(tape):
                dh = dh + part[:, t]
                own, bent = dh * there, np.tanh(new)
                dnew = dc * there + own * o * (1 - bent**2)
                dgates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), own * bent * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
                out[way] += joined.T @ dgates
                out[way + "_bias"] += dgates.sum(axis=0)
                djoined = dgates @ self.weights[way].T
                to_features[:, t] += djoined[:, :HIDDEN]
                dh = np.where(there, djoined[:, HIDDEN:], dh)
                dc = np.where(there, dnew * f, dc)
        out["inputs"] = np.einsum("pti,pth->ih", inputs, to_features * (1 - features**2), optimize=True)
        return out

    def label(self, pages: list[list[Block]], most: int = 4096) -> list[np.ndarray]:
        """For every page, which blocks are main text. Pages of similar length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order, start = np.argsort([len(p) for p in pages], kind="stable"), 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * len(pages[order[end]]) <= most:
                end += 1
            some = order[start:end]
            if len(pages[some[-1]]):
                inputs, lengths = padded([describe(pages[k]) for k in some])
                found = self.probabilities(inputs, lengths)[0] > 0.5
                for k, row, n in zip(some, found, lengths, strict=True):
                    out[k] = row[:n]
            start = end
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in rows])
    out = np.zeros((len(rows), lengths.max(initial=0), *rows[0].shape[1:]), np.float32)
    for to, x in zip(out, rows, strict=True):
        to[: len(x)] = x
    return out, lengths


def train(texts: list[str], pages: int = 1500, rounds: int = 8, seed: int = 5) -> Labeller:
    """Fit the network by Adam on made-up pages whose words come from ``texts``."""
    rng = np.random.default_rng(seed)
    made = [(describe(blocks), answers) for blocks, answers in made_up_pages(texts or ["text"], pages, rng)]
    made.sort(key=lambda x: len(x[1]))
    model = Labeller(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        for start in rng.permutation(np.arange(0, pages, 50)):
            inputs, lengths = padded([x for x, _ in made[start : start + 50]])
            answers, _ = padded([y for _, y in made[start : start + 50]])
            step += 1
            for k, slope in model.gradients(inputs, lengths, answers).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                model.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model
