"""Main text of web pages: a bidirectional LSTM labels every block with the whole page in view.

A page is cut into blocks, the texts between the borders of block elements. Each block is described
by hashed features of its tag path (names, classes and ids of the elements around it) and of its
words. One pass runs down the page and one up, so a label depends on everything before and after.

The labeller learns from pages that are laid out at random from known parts (menus, notices,
articles, comments and so on). They are filled with made-up words, so it relies on no topic, and with
what notices and footers usually say, as the elements around these often have no telling name.
"""

from __future__ import annotations

import re
from functools import cache, lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quizlake.llm.words import map_texts

PATH_SIZE, WORD_SIZE, SHAPE_SIZE, HIDDEN = 384, 256, 4, 24
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
#: Pages laid out for learning, pages in a step, and the learning rate.
TRAINING_PAGES, BATCH, RATE = 4800, 32, 0.01
#: Pages that are labelled together, and steps times pages that their arrays may span.
TOGETHER, CELLS = 64, 1 << 15

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html iframe legend li main menu nav ol option p pre search section select summary table "
    "tbody td tfoot th thead tr ul".split())
#: Elements that have no content, and those that an element of the same kind closes.
EMPTY_TAGS = frozenset({"hr"})
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|svg)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")
WORD = re.compile(r"\w+")


@lru_cache(10_000)
def path_features(tag: str, attributes: str) -> tuple[int, ...]:
    named = " ".join("".join(x) for x in NAMES.findall(attributes)).lower()
    return tuple(crc32(x.encode()) % PATH_SIZE for x in [f"<{tag}", *NAME_WORD.findall(named)])


@lru_cache(100_000)
def word_place(word: str) -> int:
    return crc32(word.encode()) % WORD_SIZE


def page_blocks(html: str) -> list[tuple[str, tuple[int, ...], float]]:
    """Text of each block with its path features and the share of its characters inside links."""
    blocks, stack, pieces = [], [], []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked, pieces
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            leaf = crc32(f"leaf {stack[-1][0]}".encode()) % PATH_SIZE if stack else 0
            features = {f for _, own in stack for f in own}
            blocks.append((text, (*features, leaf), min(linked / len(text), 1.0)))
        pieces, linked = [], 0

    for token in TOKEN.finditer(html):
        if text := token["text"]:
            pieces.append(text)
            linked += len(text) * (in_link > 0)
            continue
        tag = (token["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            flush()
            in_link = 0
            if token["close"]:
                open_ = [name for name, _ in stack]
                if tag in open_:
                    del stack[len(open_) - 1 - open_[::-1].index(tag):]
            else:
                if stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY_NEXT.get(tag, ())):
                    stack.pop()
                if tag not in EMPTY_TAGS:
                    stack.append((tag, path_features(tag, token["rest"])))
        elif tag == "a":
            in_link = 0 if token["close"] else 1
        elif tag in ("br", "img", "input", "wbr"):
            pieces.append(" ")
    flush()
    return blocks


def block_vectors(blocks: list[tuple[str, tuple[int, ...], float]]) -> np.ndarray:
    vectors = np.zeros((len(blocks), INPUT), np.float32)
    for row, (text, path, linked) in zip(vectors, blocks):
        row[list(path)] = 1
        # Every word counts, the less the more there are.
        words = WORD.findall(text.lower()) or [text]
        counts = np.bincount([word_place(word) for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-SHAPE_SIZE] = counts / np.sqrt((counts**2).sum())
        row[-SHAPE_SIZE:] = linked, np.log1p(len(words)) / 5, text[-1] in ".!?", 1
    return vectors


class BlockLabeller:
    """Two LSTM passes over a page's blocks and a logistic output for each block."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        scaled = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = [scaled(INPUT, 4 * HIDDEN), scaled(HIDDEN, 4 * HIDDEN), scaled(INPUT, 4 * HIDDEN), scaled(HIDDEN, 4 * HIDDEN),
                        scaled(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    @staticmethod
    def walk(inputs: np.ndarray, mask: np.ndarray, into: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step (steps, pages, HIDDEN), and what the way back needs."""
        given = inputs @ into
        state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, trace = [], []
        for step, on in zip(given, mask[:, :, None]):
            gates = step + state @ back
            opened = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * HIDDEN], -30, 30)))
            enter, keep, show = np.split(opened, 3, axis=1)
            fresh = np.tanh(gates[:, 3 * HIDDEN :])
            held = keep * memory + enter * fresh
            trace.append((state, memory, enter, keep, show, fresh, np.tanh(held)))
            state, memory = on * show * trace[-1][-1], on * held
            states.append(state)
        return np.stack(states), trace

    @staticmethod
    def walk_back(inputs: np.ndarray, mask: np.ndarray, back: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both matrices of ``walk`` from those of its states."""
        from_state = from_memory = np.zeros_like(slopes[0])
        into_slope, back_slope = np.zeros((inputs.shape[2], 4 * HIDDEN), np.float32), np.zeros_like(back)
        for step in range(len(trace) - 1, -1, -1):
            state, memory, enter, keep, show, fresh, shown = trace[step]
            on = mask[step][:, None]
            out = (slopes[step] + from_state) * on
            held = out * show * (1 - shown**2) + from_memory * on
            gates = np.hstack([held * fresh * enter * (1 - enter), held * memory * keep * (1 - keep),
                               out * shown * show * (1 - show), held * enter * (1 - fresh**2)])
            into_slope += inputs[step].T @ gates
            back_slope += state.T @ gates
            from_state, from_memory = gates @ back.T, held * keep
        return into_slope, back_slope

    def run(self, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability that each block is main text, from inputs (steps, pages, INPUT)."""
        into, back, into_up, back_up, out, bias = self.weights
        down, trace = self.walk(inputs, mask, into, back)
        up, trace_up = self.walk(inputs[::-1], mask[::-1], into_up, back_up)
        both = np.concatenate([down, up[::-1]], axis=2)
        return 1 / (1 + np.exp(-np.clip((both @ out)[:, :, 0] + bias, -30, 30))), (both, trace, trace_up)

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        into, back, into_up, back_up, out, bias = self.weights
        found, (both, trace, trace_up) = self.run(inputs, mask)
        slope = ((found - labels) * mask / mask.sum()).astype(np.float32)
        states = slope[:, :, None] * out[:, 0]
        return [*self.walk_back(inputs, mask, back, trace, states[:, :, :HIDDEN]),
                *self.walk_back(inputs[::-1], mask[::-1], back_up, trace_up, states[::-1, :, HIDDEN:]),
                np.einsum("tbh,tb->h", both, slope)[:, None], slope.sum(keepdims=True)[0]]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text; pages of like length go together."""
        labels, order = [np.zeros(0, bool)] * len(pages), sorted(range(len(pages)), key=lambda i: len(pages[i]))
        order = [i for i in order if len(pages[i])]
        while order:
            size = max(1, min(TOGETHER, CELLS // len(pages[order[-1]])))
            part, order = order[-size:], order[:-size]
            found, _ = self.run(*padded([pages[i] for i in part]))
            for column, i in enumerate(part):
                labels[i] = found[: len(pages[i]), column] >= 0.5
        return labels


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs, mask = np.zeros((steps, len(pages), INPUT), np.float32), np.zeros((steps, len(pages)), np.float32)
    for column, page in enumerate(pages):
        inputs[: len(page), column], mask[: len(page), column] = page, 1
    return inputs, mask


#: Parts of the training pages: elements around a part, each "tag" or "tag.class"; all made up.
MAIN_PARTS = "article main div.content div.post div.article-body section.story div.entry div.text main/article div.page/article article/section article/div.body".split()
OTHER_PARTS = (
    "nav div.menu ul.navbar div.breadcrumb header div.header div.top-bar footer div.footer aside div.sidebar div.widget div.related "
    "div.cookie div.notice div.banner div.alert div.consent div.ad div.advert div.ads div.sponsored div.promo form div.newsletter "
    "div.login section.comments div.comments div.comment ol.comment-list div.share div.social div.pagination div.tags div.copyright").split()
INNER_PARTS = "div.ad aside form div.share div.related section.comments div.comments div.newsletter div.advert nav footer div.notice".split()


#: What parts beside the main text say, with a made-up word for each "*".
NOTICES = (
    "Copyright 2020 * Inc. All rights reserved.|© 2024 * Ltd|© * 2019 - all rights reserved|Copyright (c) *|We use cookies to improve your *. Accept all cookies?|"
    "This site uses cookies. Accept|By using this site you agree to our use of cookies.|Privacy policy|Terms of use|Terms and conditions|Contact us|"
    "About us|Home|Log in|Sign in|Sign up|Register|Subscribe to our newsletter|Enter your email address|Advertisement|Sponsored|Share this|Follow us on *|"
    "Related articles|Read more|Read also: *|Leave a comment|Reply|Posted by * in *|Search|Menu|Skip to content|Back to top|Next page|Previous page").split("|")
#: Words that all kinds of text share.
COMMON = "the of and to a in is we you your our this that with for it on are by all more at from was".split()


@cache
def made_up_words() -> list[str]:
    syllables, random = "ka lo mi ter an de su ri on ve pa ni sho gu el ti or ma che do".split(), np.random.default_rng(0)
    return ["".join(random.choice(syllables, random.integers(1, 5))) for _ in range(3000)]


def made_up_page(random: np.random.Generator) -> tuple[str, set[str]]:
    """A random page, and the block texts that are its main text."""
    known = made_up_words()
    main: set[str] = set()

    def words(most: int) -> str:
        count = int(np.exp(random.uniform(0, np.log(most)))) + 1
        chosen = random.integers(0, int(1.3 * len(known)), count if random.random() < 0.95 else 1)
        said = " ".join([known[i] if i < len(known) else COMMON[i % len(COMMON)] for i in np.resize(chosen, count)])
        return said.capitalize() + str(random.choice([".", ".", ".", "", "!", ",", " |"]))

    def notice() -> str:
        return re.sub(r"\*", lambda _: str(random.choice(known)).capitalize(), str(random.choice(NOTICES)))

    def text(tag: str, most: int, kept: bool, telling: bool = False) -> str:
        said = notice() if telling else words(most)
        if kept:
            main.add(said)
        inner = f"<a href='#'>{said}</a>" if not kept and random.random() < 0.4 else f"<b>{said}" if random.random() < 0.1 else said
        return f"<{tag}>{inner}</{tag}>" if random.random() < 0.9 else f"<{tag}>{inner}"

    def part(path: str, inside: str) -> str:
        elements = [x.split(".") for x in path.split("/")]
        kind = str(random.choice(["class", "id"]))
        opened = "".join(f"<{tag} {kind}='{names[0]}'>" if names else f"<{tag}>" for tag, *names in elements)
        return opened + inside + "".join(f"</{tag}>" for tag, *_ in reversed(elements))

    def other(names: list[str]) -> str:
        if random.random() < 0.25:
            # Nothing but its words and its place tells what this is.
            return part("div", "".join(text(str(random.choice(["p", "div", "span"])), 1, False, True) for _ in range(random.integers(1, 4))))
        path, many = str(random.choice(names)), random.integers(1, 6)
        if random.random() < 0.4:
            return part(path, "<ul>" + "".join(text("li", 4, False) for _ in range(many)) + "</ul>")
        if random.random() < 0.4:
            said = notice() if random.random() < 0.5 else words(20)
            return part(path, said)
        return part(path, "".join(text(str(random.choice(["p", "p", "div", "h3", "span", "li"])), 40, False) for _ in range(many)))

    body = [other(OTHER_PARTS) for _ in range(random.integers(0, 5))]
    if random.random() < 0.95:
        inside = [text("h1", 12, True)] if random.random() < 0.8 else []
        for _ in range(int(np.exp(random.uniform(0, 3)))):
            # An article may quote a notice or say one word over and over.
            inside.append(text(str(random.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])), 120, True, random.random() < 0.08))
            if random.random() < 0.05:
                inside.append(other(INNER_PARTS))
        body.append(part(str(random.choice(MAIN_PARTS)) if random.random() < 0.8 else "div", "".join(inside)))
    body += [other(OTHER_PARTS) for _ in range(random.integers(0, 5))]
    return "<html><body>" + "".join(body) + "</body></html>", main


@cache
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 0) -> BlockLabeller:
    """The labeller after one pass over made-up pages; the same for the same arguments."""
    random, labeller = np.random.default_rng(seed), BlockLabeller(seed)
    first, second = ([np.zeros_like(x) for x in labeller.weights] for _ in range(2))
    for step in range(1, pages // BATCH + 1):
        vectors, labels = [], []
        while len(vectors) < BATCH:
            html, main = made_up_page(random)
            if blocks := page_blocks(html):
                vectors.append(block_vectors(blocks))
                labels.append(np.array([text in main for text, *_ in blocks], np.float32))
        inputs, mask = padded(vectors)
        wanted = np.zeros_like(mask)
        for column, own in enumerate(labels):
            wanted[: len(own), column] = own
        for i, slope in enumerate(labeller.gradients(inputs, mask, wanted)):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope**2 - second[i])
            rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            labeller.weights[i] = labeller.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return labeller


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``text``.

    Character references are decoded and white space inside a block becomes one blank; blocks are
    joined by a line break. Null and empty pages, and pages without main text, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def compute(rows: pa.RecordBatch) -> list:
        found = [page_blocks(page or "") for page in rows[html].to_pylist()]
        labels = shared.value.label([block_vectors(blocks) for blocks in found])
        texts = ["\n".join(text for (text, *_), keep in zip(blocks, own) if keep) for blocks, own in zip(found, labels)]
        return [pa.array(texts, pa.string())]

    return map_texts(pages, html, {text: "string"}, compute)
