"""A bidirectional recurrent network that tells article text from the rest of a page.

Each block is read as a vector of its hashed tag-path words, its hashed text
words and a few measures. One LSTM reads the blocks of a page forwards and
another backwards, so each label depends on the whole document. The network is
trained on generated layouts filled with texts of a page sample: every
layout puts an article between menus, adverts, comments and other parts that
sites surround articles with, under the names that they commonly use.
"""

from __future__ import annotations

import random
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from churnwise.llm.page_blocks import Block

PATH_SLOTS, WORD_SLOTS, MEASURES, UNITS = 512, 64, 5, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES
#: Page parts that are not the article: their elements, names and typical words.
SURROUNDINGS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination links share social tags skip", "home about contact next previous more"),
    "header": ("header div", "header masthead topbar banner branding logo top site", "welcome menu"),
    "footer": ("footer div", "footer bottom legal colophon copyright credits imprint", "copyright rights reserved privacy terms"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended recommendations trending popular rail side latest", "related popular latest"),
    "notice": ("div section aside p", "notice cookie cookies consent gdpr alert popup modal overlay paywall message disclaimer warning", "cookies accept consent privacy"),
    "advert": ("div aside section ins", "ad ads advert advertisement advertising sponsored sponsor promo promotion adsbygoogle commercial", "sponsored advertisement buy offer"),
    "form": ("form div", "form newsletter subscribe subscription signup search login register contact", "subscribe email search submit"),
    "comments": ("section div ol ul", "comments comment commentlist discussion replies reply responses respond disqus thread reader", "reply says comment posted"),
}
ARTICLE = ("article main div section", "article content post entry story body main text page blog news single")
INSIDE_ARTICLE = "p p p p p p h1 h2 h3 li blockquote pre td figcaption dd div".split()


@lru_cache(maxsize=1 << 16)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode()) % slots


def page_inputs(blocks: list[Block]) -> np.ndarray:
    """A row for each block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for at, (row, block) in enumerate(zip(rows, blocks, strict=True)):
        row[[_slot(word, PATH_SLOTS) for word in block.path]] = 1
        words = block.text.lower().split()
        row[[PATH_SLOTS + _slot(word, WORD_SLOTS) for word in words[:24]]] = 0.2
        size = len(block.text)
        row[-MEASURES:] = 1, min(np.log1p(size) / 8, 2), min(block.link_chars / size, 1), at / len(blocks), block.text[-1] in ".!?"
    return rows


@dataclass
class Labeller:
    """Weights of both directions and of the label. The gates are: input, forget, output, candidate."""

    weights: dict[str, np.ndarray]

    def _read(self, side: str, inputs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each block for pages x blocks x inputs; ``keep`` collects what training needs."""
        recurrent = self.weights[f"{side}_state"]
        driven = inputs @ self.weights[f"{side}_input"]
        state = cell = np.zeros((len(inputs), UNITS), np.float32)
        states = np.zeros((*inputs.shape[:2], UNITS), np.float32)
        for at in range(inputs.shape[1]):
            before = state, cell
            gates = driven[:, at] + state @ recurrent
            gates[:, : 3 * UNITS] = 1 / (1 + np.exp(-gates[:, : 3 * UNITS]))
            gates[:, 3 * UNITS :] = np.tanh(gates[:, 3 * UNITS :])
            take, hold, show, new = np.split(gates, 4, axis=1)
            cell = hold * cell + take * new
            shown = np.tanh(cell)
            state = show * shown
            states[:, at] = state
            if keep is not None:
                keep.append((*before, gates, shown))
        return states

    def chances(self, inputs: np.ndarray, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The chance of being article text for each block; pages are padded to the same number of blocks."""
        turned = _turned(inputs, sizes)
        kept = {side: [] if keep is not None else None for side in ("ahead", "back")}
        states = np.concatenate(
            [self._read("ahead", inputs, kept["ahead"]), _turned(self._read("back", turned, kept["back"]), sizes)], axis=2
        )
        if keep is not None:
            keep.update(kept, turned=turned, states=states)
        direct = inputs @ self.weights["direct"]
        return 1 / (1 + np.exp(-(states @ self.weights["label"] + direct)))


def _turned(pages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order, the padding left behind them."""
    at = np.arange(pages.shape[1])
    order = np.where(at < sizes[:, None], sizes[:, None] - 1 - at, at)
    return np.take_along_axis(pages, order[:, :, None], axis=1)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(page) for page in pages])
    inputs = np.zeros((len(pages), sizes.max(), pages[0].shape[1]), np.float32)
    for row, page in zip(inputs, pages, strict=True):
        row[: len(page)] = page
    return inputs, sizes


def generated_page(texts: list[str], dice: random.Random) -> tuple[list[Block], list[int]]:
    """Blocks of an invented layout, and 1 for those of its article."""
    frame = ("html", "body", *(dice.choice([(), ("div", "wrapper"), ("div", "container", "page"), ("main",)])))
    blocks: list[Block] = []
    labels: list[int] = []

    def text(most: int) -> str:
        words = dice.choice(texts).split()
        start = dice.randrange(len(words))
        return " ".join(words[start : start + dice.randint(1, most)])

    def surround(path: tuple[str, ...]) -> None:
        elements, names, typical = (x.split() for x in SURROUNDINGS[dice.choice(list(SURROUNDINGS))])
        tag, own = dice.choice(elements), dice.sample(names, dice.randint(1, 2))
        own = [] if tag in ("nav", "header", "footer", "aside", "form") and dice.random() < 0.5 else own
        long = dice.choice([4, 12, 60])
        for _ in range(dice.randint(1, 6)):
            inner = dice.choice([(), ("p",), ("ul", "li"), ("li",), ("div",), ("li", "a"), ("h3",)])
            words = text(long) if dice.random() < 0.8 else f"{dice.choice(typical)} {text(4)}"
            blocks.append(Block(words, (*path, tag, *own, *inner), len(words) if "a" in inner else 0))
            labels.append(0)

    for _ in range(dice.randint(0, 4)):
        surround(frame)
    tags, names = (x.split() for x in ARTICLE)
    tag = dice.choice(tags)
    article = (*frame, tag, *(dice.sample(names, dice.randint(tag == "div", 2)) if dice.random() < 0.7 or tag == "div" else ()))
    for at in range(dice.choice([1, 3, 8, 20])):
        if at and dice.random() < 0.08:
            surround(article)
        inner = "h1" if at == 0 and dice.random() < 0.8 else dice.choice(INSIDE_ARTICLE)
        words = text(dice.choice([3, 12, 80]))
        blocks.append(Block(words, (*article, inner, *(["b"] if dice.random() < 0.1 else [])), 0))
        labels.append(1)
    if dice.random() < 0.3:
        surround(article)
    for _ in range(dice.randint(0, 4)):
        surround(frame)
    return blocks, labels


def train_labeller(texts: list[str], pages: int = 1500, rounds: int = 4, batch: int = 32, seed: int = 7) -> Labeller:
    """Fit the network by back-propagation through time with Adam; the same texts and seed give the same weights."""
    dice, noise = random.Random(seed), np.random.default_rng(seed)
    texts = [text for text in texts if text.split()] or ["text"]
    examples = [generated_page(texts, dice) for _ in range(pages)]
    rows = [(page_inputs(blocks), np.array(labels, np.float32)) for blocks, labels in examples]
    shapes = {"label": (2 * UNITS,), "direct": (INPUTS,)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}_input": (INPUTS, 4 * UNITS), f"{side}_state": (UNITS, 4 * UNITS)}
    model = Labeller({name: (noise.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()})
    slow = {name: np.zeros((2, *shape), np.float32) for name, shape in shapes.items()}
    step = 0
    for _ in range(rounds):
        dice.shuffle(rows)
        for first in range(0, len(rows), batch):
            part = sorted(rows[first : first + batch], key=lambda row: len(row[1]))
            inputs, sizes = padded([row for row, _ in part])
            wanted = padded([labels[:, None] for _, labels in part])[0][:, :, 0]
            step += 1
            for name, slope in _slopes(model, inputs, sizes, wanted).items():
                mean, square = slow[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                pace = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model.weights[name] -= pace * mean / (np.sqrt(square) + 1e-8)
    return model


def _slopes(model: Labeller, inputs: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over all blocks."""
    kept: dict = {}
    real = np.arange(inputs.shape[1]) < sizes[:, None]
    error = ((model.chances(inputs, sizes, kept) - wanted) * real / real.sum()).astype(np.float32)
    slopes = {
        "label": np.einsum("pb,pbu->u", error, kept["states"]),
        "direct": np.tensordot(error, inputs, 2) + 1e-4 * model.weights["direct"],
    }
    spread = error[:, :, None] * model.weights["label"]
    for side, into, read in (("ahead", spread[:, :, :UNITS], inputs), ("back", _turned(spread[:, :, UNITS:], sizes), kept["turned"])):
        recurrent = model.weights[f"{side}_state"]
        driven = np.zeros((*read.shape[:2], 4 * UNITS), np.float32)
        slopes[f"{side}_state"] = np.zeros_like(recurrent)
        to_state = to_cell = np.zeros((len(read), UNITS), np.float32)
        for at in range(read.shape[1] - 1, -1, -1):
            state, cell, gates, shown = kept[side][at]
            take, hold, show, new = np.split(gates, 4, axis=1)
            to_state = to_state + into[:, at]
            to_cell = to_cell + to_state * show * (1 - shown**2)
            driven[:, at] = np.concatenate(
                [to_cell * new * take * (1 - take), to_cell * cell * hold * (1 - hold), to_state * shown * show * (1 - show), to_cell * take * (1 - new**2)],
                axis=1,
            )
            slopes[f"{side}_state"] += state.T @ driven[:, at]
            to_state, to_cell = driven[:, at] @ recurrent.T, to_cell * hold
        slopes[f"{side}_input"] = np.tensordot(read, driven, ((0, 1), (0, 1)))
    return slopes
