"""Main text of web pages: a recurrent network labels every block of text as article or not.

A page is read as the sequence of its blocks, the runs of text between block-level tags. Each block
is described by hashed vectors of its tag path and of its words. A bidirectional LSTM passes over the
whole sequence, so a block is judged by what stands before and after it as well.

No labelled pages are needed. The network learns from pages laid out at random: made-up site
layouts, whose article and other parts are known, filled with text that stands in such parts of real
pages. So it learns the words of notices, adverts and comments too, and knows them where no name does.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.sources.tables import read_table

SLOTS = 1 << 14
WIDTH = 16
HIDDEN = 16
#: Weight of a block's words beside its length and tag path, which tell more where they name a part.
WORD_SHARE = 0.3
#: Words remembered by a task before it starts afresh.
CACHED_WORDS = 200_000
#: Elements whose content is never text of the page. Those that a head may hold are among them, so
#: a page's head gives no text, and where its end tag was left out the body is still read.
UNSEEN = "script|style|noscript|noframes|template|title|svg|math|textarea|select|iframe|object"
#: Tags that stand within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that open nothing. A head counts as one, as what it holds is unseen or void itself.
VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A title left open ends where the head ends or the body starts.
    r"|<title(?![\w:-])[^>]*>[^<]*(?=<(?:/head\s*>|body(?![\w:-]))(?![^<]*</title))"
    rf"|<(?P<unseen>{UNSEEN})(?![\w:-])[^>]*?(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD_PART = re.compile(r"[a-z]+")


def blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text and tag path of every block with text, in page order.

    The path has the names of all open elements and the words of their class, id and role, each
    where it stands innermost. So replies to replies have the path of the first comment. White space
    in a block becomes one space; a line break counts as white space.
    """
    found, stack, text = [], [], []

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((line, stack[-1][1] if stack else ()))

    at = 0
    for tag in TAG.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE and not NAMED.search(tag["rest"]):
            continue
        if name not in INLINE:
            flush()
        if tag["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID and name not in INLINE and not tag["rest"].endswith("/"):
            if stack and stack[-1][0] == name and name in ("p", "li", "td", "tr", "dt", "dd", "option"):
                stack.pop()
            given = " ".join(next(filter(None, m), "") for m in NAMED.findall(tag["rest"]))
            words = dict.fromkeys([name, *("." + w for w in WORD_PART.findall(given.lower()))])
            stack.append((name, (*(w for w in (stack[-1][1] if stack else ()) if w not in words), *words)))
    text.append(page[at:])
    flush()
    return found


class Slots(dict):
    """Slot of each word as written, without case and surrounding punctuation."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = zlib.crc32(word.strip(".,:;!?").lower().encode(errors="replace")) % SLOTS
        return slot


def features(block: tuple[str, tuple[str, ...]], known: Slots) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a block's length, tag path and words, and their shares; long texts don't outweigh the path."""
    text, path = block
    if len(known) > CACHED_WORDS:
        known.clear()
    place = [known[p] for p in (f"#{len(text).bit_length()}", *("<" + p for p in path), *("<<" + p for p in path[-2:]))]
    words = list(dict.fromkeys(map(known.__getitem__, text.split())))
    shares = np.full(len(place) + len(words), len(place) ** -0.5)
    shares[len(place) :] = WORD_SHARE * len(words) ** -0.5
    return np.array(place + words), shares


class BlockLabeller:
    """A bidirectional LSTM over blocks; arrays are (blocks, pages, numbers)."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 0.15, shape)
        self.weights = {"vectors": near(SLOTS, WIDTH), "out": near(2 * HIDDEN, 1), "bias": np.zeros(1)}
        for side in "fb":
            forget = np.zeros(4 * HIDDEN)
            forget[HIDDEN : 2 * HIDDEN] = 1
            self.weights |= {f"in_{side}": near(WIDTH, 4 * HIDDEN), f"rec_{side}": near(HIDDEN, 4 * HIDDEN), f"at_{side}": forget}

    def describe(self, pages: list[list[tuple[np.ndarray, np.ndarray]]]) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of all blocks, and which places hold a block."""
        given = np.zeros((max(map(len, pages)), len(pages), WIDTH))
        inside = np.zeros(given.shape[:2], bool)
        for k, page in enumerate(pages):
            inside[: len(page), k] = True
            for t, (slots, shares) in enumerate(page):
                given[t, k] = shares @ self.weights["vectors"][slots]
        return given, inside

    def run(self, given: np.ndarray, inside: np.ndarray, side: str, steps: list | None = None) -> np.ndarray:
        """States after each block. Places after a page's last block leave the state as it is."""
        w, n = self.weights, HIDDEN
        state = memory = np.zeros((given.shape[1], n))
        states = np.zeros((*given.shape[:2], n))
        inputs = given @ w[f"in_{side}"] + w[f"at_{side}"]
        for t in range(len(given)) if side == "f" else reversed(range(len(given))):
            gates = inputs[t] + state @ w[f"rec_{side}"]
            gates[:, : 3 * n] = 1 / (1 + np.exp(-gates[:, : 3 * n]))
            gates[:, 3 * n :] = np.tanh(gates[:, 3 * n :])
            new = gates[:, n : 2 * n] * memory + gates[:, :n] * gates[:, 3 * n :]
            here = inside[t][:, None]
            if steps is not None:
                steps.append((t, state, memory, gates, np.tanh(new), here))
            state = np.where(here, gates[:, 2 * n : 3 * n] * np.tanh(new), state)
            memory = np.where(here, new, memory)
            states[t] = state
        return states

    def label(self, pages: list[list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
        """Probability (blocks, pages) that a block belongs to the article."""
        given, inside = self.describe(pages)
        states = np.concatenate([self.run(given, inside, s) for s in "fb"], 2)
        return 1 / (1 + np.exp(-(states @ self.weights["out"] + self.weights["bias"])[:, :, 0]))

    def gradients(self, pages: list[list[tuple[np.ndarray, np.ndarray]]], labels: list[list[int]]) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks."""
        w, n, steps = self.weights, HIDDEN, {"f": [], "b": []}
        given, inside = self.describe(pages)
        states = np.concatenate([self.run(given, inside, s, steps[s]) for s in "fb"], 2)
        error = 1 / (1 + np.exp(-(states @ w["out"] + w["bias"])))
        for k, page in enumerate(labels):
            error[: len(page), k, 0] -= page
        error *= inside[:, :, None] / inside.sum()
        grads = {"out": np.einsum("tph,tpo->ho", states, error), "bias": error.sum((0, 1))}
        back, d_given = error @ w["out"].T, np.zeros_like(given)
        for k, side in enumerate("fb"):
            g_gates = np.zeros((*given.shape[:2], 4 * n))
            g_rec, d_state, d_memory = np.zeros_like(w[f"rec_{side}"]), 0.0, 0.0
            for t, state, memory, gates, out, here in reversed(steps[side]):
                d = d_state + back[t][:, k * n : (k + 1) * n]
                i, f, o, new = (gates[:, a * n : (a + 1) * n] for a in range(4))
                d_new = here * (d_memory + d * o * (1 - out**2))
                g = np.concatenate([d_new * new * i * (1 - i), d_new * memory * f * (1 - f), here * d * out * o * (1 - o), d_new * i * (1 - new**2)], 1)
                g_gates[t] = g
                g_rec += state.T @ g
                d_state = g @ w[f"rec_{side}"].T + np.where(here, 0, d)
                d_memory = np.where(here, d_new * f, d_memory)
            grads |= {f"rec_{side}": g_rec, f"in_{side}": np.einsum("tpw,tpg->wg", given, g_gates), f"at_{side}": g_gates.sum((0, 1))}
            d_given += g_gates @ w[f"in_{side}"].T
        slots, shares = (np.concatenate([block[i] for page in pages for block in page]) for i in range(2))
        pulls = np.concatenate([d_given[: len(page), k] for k, page in enumerate(pages)])
        pulls = np.repeat(pulls, [len(block[0]) for page in pages for block in page], 0) * shares[:, None]
        return grads | {"vectors": np.stack([np.bincount(slots, pull, SLOTS) for pull in pulls.T], 1)}


#: Names that sites give to the element around the article, and to the parts that are not article.
ARTICLE_NAMES = "article content post entry story main text body page single hentry news".split()
OTHER_PARTS = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs links toc tabs topbar",
    "header": "header masthead site logo branding top banner",
    "footer": "footer copyright legal bottom colophon imprint",
    "aside": "sidebar aside related widget widgets recommended popular more tags author bio",
    "notice": "cookie notice consent gdpr banner alert popup modal overlay privacy warning message",
    "advert": "ad ads advert advertisement sponsored promo promotion banner adsense commercial teaser",
    "form": "form search login newsletter subscribe signup contact subscription",
    "comments": "comments comment respond reply discussion replies disqus reader readers thread",
    "share": "share social sharing buttons follow like",
}
PART_TAGS = {"nav": "nav div ul", "header": "header div", "footer": "footer div", "aside": "aside div section",
             "form": "form div", "comments": "section div ol", "notice": "div aside section", "advert": "div aside section ins"}
#: The part that a word of a tag path tells of. Names that several parts share tell of none.
PART_OF = {w: "article" for w in "article main .article .post .entry .story .hentry".split()}
PART_OF |= {k: k for k in ("nav", "header", "footer", "aside", "form")}
PART_OF |= {"." + w: k for k, names in OTHER_PARTS.items() for w in names.split() if sum(w in n.split() for n in OTHER_PARTS.values()) == 1}


def part_of(path: tuple[str, ...]) -> str | None:
    """The part of the page that a tag path names, or None if it names none or can be read in two ways."""
    named = [PART_OF[w] for w in path if w in PART_OF]
    if "article" in named and set(named) != {"article"} and named[-1] in ("article", "header"):
        return None
    return named[-1] if named else None


def texts_by_part(pages: Iterable[str]) -> dict[str, list[str]]:
    """Texts of the blocks of real pages by the part that their path names; all texts under "any"."""
    texts: dict[str, list[str]] = {"any": []}
    for page in pages:
        for text, path in blocks(page):
            texts["any"].append(text)
            if part := part_of(path):
                texts.setdefault(part, []).append(text)
    return texts


def made_up_page(rng: np.random.Generator, texts: dict[str, list[str]], worded: bool = True) -> tuple[str, list[int]]:
    """A page with a random layout, and for each block whether it belongs to the article.

    Each part has text from the same part of real pages, or any text where none is known. In a
    ``worded`` page some parts with text of their own have no telling name.
    """
    pick = lambda options: options[rng.integers(len(options))]
    text = lambda kind: pick(texts.get(kind) or texts["any"])
    short = lambda kind: " ".join(text(kind).split()[: rng.integers(1, 6)])
    unnamed = lambda kind: worded and kind in texts and "article" in texts and rng.random() < 0.5
    labels: list[int] = []

    def lines(count: int, kind: str) -> str:
        article = kind == "article"
        labels.extend([int(article)] * count)
        wrap = ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<p><b>{}<br>"] if article else ["<p>{}</p>", "<div>{}</div>", "<li><a href='/x'>{}</a></li>", "<p>{}"]
        return "".join(pick(wrap).format(text(kind) if article or rng.random() < 0.5 else short(kind)) for _ in range(count))

    def other(kind: str) -> str:
        tag = pick(PART_TAGS.get(kind, "div").split())
        named = pick(OTHER_PARTS[kind].split())
        given = f' {pick(["class", "id"])}="{named}"' if tag in ("div", "section", "ul", "ol", "ins") or rng.random() < 0.4 else ""
        if unnamed(kind):
            tag, given = "div", ""
        plain = rng.random() < 0.4
        if plain:
            labels.append(0)
        inner = text(kind) if plain else lines(rng.integers(1, 7), kind)
        for _ in range(rng.integers(1, 7) if kind == "comments" and rng.random() < 0.5 else 0):
            inner = f"<ol><li><div>{lines(1, kind)}{inner}</div></li></ol>"
        return f"<{tag}{given}>{inner}</{tag}>"

    kinds = list(OTHER_PARTS)
    before = [k for k in ("notice", "header", "nav", "advert", "form", "aside") if rng.random() < 0.4]
    page = pick(["<html><body>", "<body>", "<html><body><div>"]) + "".join(map(other, before))
    tag = pick(["article", "article", "main", "div", "section", "td"])
    given = f' class="{pick(ARTICLE_NAMES)}"' if tag not in ("article", "main") or rng.random() < 0.3 else ""
    if unnamed("article"):
        tag, given = "div", ""
    around = [pick(["div", "div", "section"]) for _ in range(rng.integers(1, 10) if rng.random() < 0.4 else 0)]
    page += f"<{tag}{given}>" + "".join(f"<{t}>" for t in around)
    if rng.random() < 0.8:
        labels.append(1)
        title = f"<{pick(['h1', 'h1', 'h2'])}>{text('article')}</h1>"
        page += f"<header>{title}</header>" if rng.random() < 0.1 else title
    for _ in range(rng.integers(1, 4)):
        page += lines(rng.integers(1, 9), "article")
        if rng.random() < 0.2:
            labels.append(1)
            page += f"<{(t := pick(['h2', 'h3', 'blockquote', 'pre', 'figcaption']))}>{short('article')}</{t}>"
        if rng.random() < 0.25:
            page += other(pick(kinds))
    page += "".join(f"</{t}>" for t in reversed(around)) + f"</{tag}>" + "".join(other(k) for k in ("comments", "share", "aside", "advert", "form", "nav", "footer") if rng.random() < 0.4)
    return page, labels


def train(texts: dict[str, list[str]], pages: int, rounds: int, seed: int = 0) -> BlockLabeller:
    """Fit the network to made-up pages with the given text, with Adam."""
    model, rng = BlockLabeller(seed), np.random.default_rng(seed)
    known, read = Slots(), []
    for k in range(pages):
        # Half of the pages keep their words, so that the network doesn't lean on those it knows.
        page, labels = made_up_page(rng, texts, worded=k % 2 == 1)
        read.append(([features((text if k % 2 else "x" * len(text), path), known) for text, path in blocks(page)], labels))
    read = [(b, labels) for b, labels in read if b and len(b) == len(labels)]
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        some = [read[i] for i in rng.integers(len(read), size=64)]
        rate = 0.02 * (1 - step / (rounds + 1))
        for k, g in model.gradients([b for b, _ in some], [labels for _, labels in some]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model.weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def pooled(chances: np.ndarray, page: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """Chances of a page's blocks after each has heard the mean of all blocks with its tag path.

    One odd paragraph of an article then stays with the others. Where a path names nothing, article
    and other parts may share it, and each block keeps its own chance.
    """
    odds = np.log(chances + 1e-9) - np.log(1 - chances + 1e-9)
    paths: dict[tuple[str, ...], int] = {}
    place = np.array([paths.setdefault(path, len(paths)) for _, path in page])
    named = np.array([any(w[0] == "." or w in PART_OF for w in path) for path in paths])
    odds += (named * np.bincount(place, odds) / np.bincount(place))[place]
    return 1 / (1 + np.exp(-odds))


def extract_text(pages: DataFrame, sample: int = 1000, made_up: int = 3000, rounds: int = 400) -> DataFrame:
    """Add the main text of every page as column text, one line per block.

    Character references are decoded and white space within a block becomes one space. The article
    comes without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments. A null, empty or textless page gives an empty text. A column named text is
    replaced. The text for the made-up training pages comes from the ``sample`` pages that come first
    by a hash of their html.
    """
    some = pages.where("length(html) between 1 and 100000").select("html").orderBy(F.xxhash64("html"), "html").limit(sample)
    texts = texts_by_part(row["html"] for row in some.toLocalIterator())
    model = train(texts if texts["any"] else {"any": ["text"]}, made_up, rounds)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Slots()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                read = [blocks(h.as_py() or "") for h in part["html"]]
                texts = [""] * len(read)
                order = sorted((k for k, b in enumerate(read) if b), key=lambda k: len(read[k]))
                for a in range(0, len(order), 50):
                    group = order[a : a + 50]
                    found = model.label([[features(b, known) for b in read[k]] for k in group])
                    for column, k in enumerate(group):
                        chances = pooled(found[: len(read[k]), column], read[k])
                        texts[k] = "\n".join(b[0] for b, chance in zip(read[k], chances, strict=True) if chance >= 0.5)
                yield part.append_column("text", pa.array(texts, pa.string()))

    rows = pages.drop("text")
    return rows.mapInArrow(extract, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every row of the pages table."""
    found = extract_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
