"""Find and mask personal data: fixed patterns, and a trained character tagger for other spellings.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers written in full.  The tagger (bidirectional LSTM with CRF transitions)
learns the same kinds with looser spellings, such as a phone number without
its plus sign or an address with spaces around the at sign.  What it finds is
checked for plausibility and added where no pattern matched.  Addresses with
"(at)" or "[at]" are certain by their form, so they are added whatever it says.

Every kind holds a digit or an at sign, which may be spelled "(at)" or "[at]".
The tagger therefore reads the windows that hold a digit or any part of what
may be an address around such a sign.  Windows overlap by half; each character
takes its tag from the window in whose middle it lies nearest, and spans are
put together over the whole text.  NULL and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.char_tagger import CharTagger, char_classes, code_points

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
TRAINING_TEXTS = 400  # stretches of text taken from the corpus to train in
TRAINING_ROWS = 1200

Span = tuple[str, int, int]

_AT = r"(?:@|[(\[]at[)\]])"
_DOT = r"(?:\.|[(\[]dot[)\]])"
_TELLING = re.compile(rf"[0-9]|{_AT}")
_FROM_AT = re.compile(rf"{_AT}(?: ?[\w-]++(?: ?{_DOT} ?[\w-]++)*+)?")
_NAME = re.compile(r"[\w.%+-]")
_SPELLED_AT = re.compile(r"[(\[]at[)\]]")
_SPELLED = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++ ?{_SPELLED_AT.pattern} ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)+"
)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match starts at the first digit of a run: later starts in a run fail as the first one does.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; end is exclusive."""
    if not _TELLING.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern, holds in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda match: 8 <= len(_digits(match)) <= 15),
    ):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m.group())]
    return found


def _plausible(kind: str, text: str) -> bool:
    digits, signs = len(_digits(text)), sum(c in " ().-" for c in text)
    if kind == "email":
        return re.fullmatch(rf"[\w.%+-]+ ?{_AT} ?[\w-]+(?: ?{_DOT} ?[\w-]+)+", text) is not None and "." in text
    if kind == "phone":
        return 9 <= digits <= 15 and signs >= 2 and re.fullmatch(r"[(0-9][0-9 ().-]*[0-9]", text) is not None and text.count(".") != 3
    return kind == "card" and re.fullmatch(r"[0-9][0-9 .-]+[0-9]", text) is not None and _is_card(text)


def _window_numbers(text: str, points: np.ndarray) -> np.ndarray:
    """Numbers of the half-overlapping windows that hold a digit or part of a possible address."""
    telling, done = (points >= 48) & (points < 58), 0
    for match in _FROM_AT.finditer(text):
        start = match.start()
        if start > done and text[start - 1] == " ":
            start -= 1
        while start > done and _NAME.match(text[start - 1]):
            start -= 1
        telling[start : match.end()] = True
        done = match.end()
    last = np.flatnonzero(telling) // (WINDOW // 2)
    return np.unique(np.concatenate([last, np.maximum(last - 1, 0)]))


def _join_windows(length: int, numbers: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """One tag per character, from the window in whose middle it lies nearest."""
    joined, distance = np.zeros(length + WINDOW, np.int8), np.full(length + WINDOW, WINDOW)
    from_middle = np.abs(np.arange(WINDOW) - WINDOW // 2 + 0.5)
    for start, row in zip((numbers * (WINDOW // 2)).tolist(), tags):
        place = slice(start, start + WINDOW)
        nearer = from_middle < distance[place]
        joined[place][nearer], distance[place][nearer] = row[nearer], from_middle[nearer]
    return joined[:length]


def _spans_of(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Spelled-out addresses and plausible runs of one tag, where they touch no known span."""
    free = lambda start, end, spans: not any(s < end and start < e for _, s, e in spans)
    spelled = _SPELLED.finditer(text) if _SPELLED_AT.search(text) else ()
    found = [("email", *m.span()) for m in spelled if free(*m.span(), known)]
    borders, known = np.flatnonzero(np.diff(tags, prepend=0, append=0)), known + found
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if not tags[start]:
            continue
        kind = KINDS[tags[start] - 1]
        while start < end and text[start] in " \n,:;":
            start += 1
        while start < end and text[end - 1] in " \n,:;.":
            end -= 1
        if free(start, end, known) and _plausible(kind, text[start:end]):
            found.append((kind, start, end))
    return found


def tagged_spans(texts: list[str], tagger: CharTagger, known: list[list[Span]]) -> Iterator[list[Span]]:
    """For each text the spans that the fixed patterns miss; windows of many texts are read together."""
    waiting, windows = [], 0

    def read() -> Iterator[list[Span]]:
        rows = [
            np.append(char_classes(points).astype(np.int8), np.full(WINDOW, char_classes(np.array([10]))[0], np.int8))[
                numbers[:, None] * (WINDOW // 2) + np.arange(WINDOW)
            ]
            for _, points, numbers, _ in waiting
        ]
        every = np.concatenate(rows)
        tags = np.concatenate([tagger.tag(every[k : k + 512]).astype(np.int8) for k in range(0, len(every), 512)] or [every])
        low = 0
        for text, points, numbers, own in waiting:
            yield _spans_of(text, _join_windows(len(points), numbers, tags[low : low + len(numbers)]), own)
            low += len(numbers)

    for text, own in zip(texts, known):
        points = code_points(text if _TELLING.search(text) else "")
        waiting.append((text, points, _window_numbers(text, points), own))
        windows += len(waiting[-1][2])
        if windows >= 4096:
            yield from read()
            waiting, windows = [], 0
    if waiting:
        yield from read()


def _written(kind: int, rng: np.random.Generator) -> tuple[str, int]:
    """A made-up value and its tag; kinds past the last give numbers that are no personal data."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    name = lambda: "".join(map(chr, rng.integers(97, 123, rng.integers(3, 10))))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        at, dot = pick("@", "@", " @ ", "(at)"), pick(".", ".", ".")
        return f"{name()}{pick('.', '_', '')}{pick(name(), number(2))}{at}{name()}{dot}{pick('com', 'org', 'example.com')}", 1
    if kind == 1:
        return ".".join(str(x) for x in rng.integers(0, 256, 4)), 2
    if kind == 2:
        return pick("", " ", "-").join(number(4) for _ in range(4)), 3
    if kind == 3:
        area, rest = pick(f"({number(3)}) ", f"{number(3)}-", f"{number(3)} ", f"{number(3)}."), pick("-", " ", ".")
        return f"{pick('+1 ', '+44 ', '', '', '001 ')}{area}{number(3)}{rest}{number(4)}", 4
    year = f"{rng.integers(1900, 2100)}"
    return pick(number(rng.integers(1, 14)), f"{year}-{number(2)}-{number(2)}", f"{number(2)}.{number(2)}", f"{year}", f"{number(1)},{number(3)}", f"{number(2)}:{number(2)}:{number(2)}", f"@{name()}"), 0


def train_tagger(texts: list[str], rows: int = TRAINING_ROWS) -> CharTagger:
    """Train on stretches of real text with labelled made-up values written into them."""
    rng = np.random.default_rng(5)
    plain = [t for t in (re.sub(rf"\S*(?:{_TELLING.pattern})\S*", "", t or "") for t in texts) if t.strip()] or ["some words of plain text here. "]
    chars, tags = np.zeros((rows, WINDOW), np.int64), np.zeros((rows, WINDOW), np.int64)
    for row in range(rows):
        around = (plain[row % len(plain)] + " ") * (1 + 2 * WINDOW // (len(plain[row % len(plain)]) + 1))
        value, tag = _written(row % 6, rng)
        cut = int(rng.integers(0, WINDOW))
        start = int(rng.integers(0, len(around) - WINDOW + 1))
        before, after = around[start : start + cut], around[start + cut : start + WINDOW]
        joined = f"{before} {value} {after}"[:WINDOW].ljust(WINDOW)
        chars[row] = char_classes(code_points(joined))
        tags[row, cut + 1 : cut + 1 + len(value)] = tag
    return CharTagger.new(len(KINDS) + 1).fit(chars, tags)


def fit_on_corpus(docs: DataFrame, text: str = "text") -> CharTagger:
    """Train on up to ``TRAINING_TEXTS`` stretches around digits and at signs, one for each class of their hash."""
    place = F.regexp_instr(F.col(text), F.lit("[0-9@]"))
    stretch = F.substring(F.col(text), F.greatest(place - 100, F.lit(1)), F.lit(200)).alias("stretch")
    classes = docs.where(place > 0).select(stretch).groupBy(F.pmod(F.xxhash64("stretch"), F.lit(TRAINING_TEXTS)))
    return train_tagger(sorted(row[1] for row in classes.agg(F.min("stretch")).collect()))


def find_personal_data(docs: DataFrame, text: str = "text", tagger: CharTagger | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: arrays of (kind, start, end) in code points.

    ``spans`` holds the pattern spans and those of other spellings.
    Columns of these names in the input are replaced.
    """
    tagger = tagger or fit_on_corpus(docs, text)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [value or "" for value in batch]
            known = [pattern_spans(value) for value in texts]
            every = [
                sorted(own + more, key=lambda s: (KINDS.index(s[0]), s[1]))
                for own, more in zip(known, tagged_spans(texts, tagger, known))
            ]
            as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
            yield pd.DataFrame({"known": list(map(as_rows, known)), "every": list(map(as_rows, every))})

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    spans = "array<struct<kind:string,start:int,end:int>>"
    kept = [c for c in docs.columns if c not in ("pattern_spans", "spans")]
    found = docs.select(*kept, F.pandas_udf(find, f"known {spans}, every {spans}")(F.col(text)).alias("__found"))
    return found.select(*kept, F.col("__found.known").alias("pattern_spans"), F.col("__found.every").alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text", tagger: CharTagger | None = None) -> DataFrame:
    """The same rows with each span in the text replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    step = lambda done, s: F.when(s["start"] < done["end"], done).otherwise(
        F.struct(
            F.concat(done["text"], F.substring(text, done["end"] + 1, s["start"] - done["end"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"),
            s["end"].alias("end"),
        )
    )
    masked = F.aggregate(
        ordered,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        step,
        lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))),
    )
    found = find_personal_data(docs, text, tagger)
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col(text))).select(docs.columns)
