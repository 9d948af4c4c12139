"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Rules find what is written in the usual forms.  A character-level network (see
``char_tagger``) adds what they miss: numbers with other marks or a mistyped digit,
addresses that hide their @ sign.  All these hold a digit, an @ or an ``(at)``, so the
network reads the windows of a text that have one.  Windows overlap by half; from the
spans found in all of them, the set of disjoint spans with the highest total score stays.

The network learns from passages of the corpus, a bounded sample.  Their labels are the
spans found by rules.  Other numbers are taken out, as nobody knows what they are;
personal data and harmless numbers, made up in many written forms, are put between the
words instead.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.char_tagger import CharTagger, to_codes
from tidecast.llm.columns import whole_text

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96  # characters read at once
WINDOWS_AT_ONCE = 1024
LEARNT_WINDOW = 64  # characters of a window to learn from
SAMPLE = 3_000  # passages of the corpus to learn from
EXAMPLES = 12_000  # training windows made from them
SPANS = "array<struct<kind:string,start:long,end:long,by_rule:boolean>>"

SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]", re.IGNORECASE)
_SIGNED_WORD = re.compile(r"(?:\S+\s?)?[(\[]at[)\]](?:\s?\S+)?|\S*[0-9@]\S*", re.IGNORECASE)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a span that the network adds must look like, and how many digits it may have.
FORMS = {"email": (re.compile(r".*(@|\bat\b).*", re.IGNORECASE), 0, 64), "ip": (re.compile(r"[0-9A-Fa-f:. \[\]]+"), 1, 32),
         "card": (re.compile(r"[0-9 ./-]+"), 13, 19), "phone": (re.compile(r"[0-9 ()./+-]+"), 7, 15)}

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def has_check_digit(digits: list[int]) -> bool:
    """Whether the last digit fits the others by the Luhn rule of card numbers."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def find_by_rule(text: str, checked: bool = True) -> list[Span]:
    """Spans in the usual forms, the leftmost first and disjoint within a kind; sorted by start, then kind.

    Without ``checked`` card numbers may have a wrong check digit."""
    found, end = [], 0
    for domain in _DOMAIN.finditer(text):
        # The name before the @ reaches back to the last other character or address.
        start = domain.start()
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < domain.start():
            end = domain.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and (not checked or has_check_digit(digits)):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def made_up(rng: random.Random) -> tuple[str, str | None]:
    """A made-up piece of personal data and its kind, or a harmless number (no kind)."""
    def number(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))

    at, dot = rng.choice([("@", "."), (" @ ", "."), ("(at)", "."), (" (at) ", "."), ("[at]", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", " dot ")])
    name = rng.choice([word(), f"{word()}.{word()}", f"{word()}.{number(2)}", f"{word()}_{number(3)}"])
    email = f"{name}{at}{word()}{rng.choice(['', number(1)])}{dot}{rng.choice(['com', 'org', 'net', 'de', f'example{dot}com'])}"
    mark, gap = rng.choice([" ", "-", ".", "", "/"]), rng.choice([" ", "-", "."])
    phone = rng.choice([f"({number(3)}) {number(3)}-{number(4)}", gap.join((number(3), number(3), number(4))), f"00{number(2)}{gap}{number(3)}{gap}{number(7)}",
                        f"0{number(3)}{rng.choice(' -/')}{number(rng.randint(6, 8))}", f"+{number(2)}{gap}{number(3)}{gap}{number(6)}",
                        f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"+{number(2)}/{number(3)}/{number(7)}"])
    card = rng.choice([mark.join(number(4) for _ in range(4)), number(16), f"{number(4)}{mark}{number(6)}{mark}{number(5)}"])
    byte = [str(rng.randint(0, 255)) for _ in range(4)]
    ip = rng.choice([".".join(byte), " . ".join(byte), "[.]".join(byte), ":".join(f"{rng.getrandbits(16):x}" for _ in range(8)), f"2001:db8::{rng.getrandbits(16):x}"])
    harmless = rng.choice([
        f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", f"{rng.randint(1, 28):02}.{rng.randint(1, 12):02}.{rng.randint(1900, 2030)}",
        f"{rng.randint(0, 23):02}:{number(2)}:{number(2)}", f"{rng.randint(1, 999)},{number(3)}.{number(2)}", f"v{number(1)}.{number(2)}.{number(1)}", f"{number(1)}.{number(1)}.",
        f"#{number(rng.randint(3, 8))}", number(rng.randint(1, 6)), f"{rng.randint(1900, 2000)}-{rng.randint(1900, 2030)}", f"0.{number(8)}", f"{number(3)}%",
        f'"{rng.getrandbits(160):040x}"', f"{rng.getrandbits(128):032x}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"@{word()}", f"${number(4)}.{number(2)}"])
    text, kind = rng.choice([(email, "email"), (ip, "ip"), (card, "card"), (phone, "phone"), (harmless, None), (harmless, None)])
    return (text.upper() if rng.random() < 0.1 else text), kind


def without_unknown(text: str) -> str:
    """``text`` without the words that hold a sign of personal data but belong to no span found by rules."""
    spans = find_by_rule(text, checked=False)
    return _SIGNED_WORD.sub(lambda m: m[0] if any(s < m.end() and m.start() < e for _, s, e in spans) else "", text)


def labelled_windows(passages: list[str], examples: int = EXAMPLES, size: int = LEARNT_WINDOW, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and states of windows to learn from, made of ``passages`` and made-up data between their words."""
    rng, passages = random.Random(seed), [without_unknown(passage) for passage in passages]
    codes, states = np.empty((2, examples, size), dtype=np.int64)
    for i in range(examples):
        text = rng.choice(passages) if passages else ""
        spans = find_by_rule(text, checked=False)
        if i % 4:
            gaps = [m.end() for m in re.finditer(r"\s", text) if not any(s < m.end() < e for _, s, e in spans)]
            at, (piece, kind) = rng.choice(gaps or [0]), made_up(rng)
            more = len(piece) + 1
            spans = [(k, s + more * (s >= at), e + more * (s >= at)) for k, s, e in spans] + ([(kind, at, at + len(piece))] if kind else [])
            text = f"{text[:at]}{piece}{rng.choice([' ', ' ', ' ', ',', '.', '!', '*', '#'])}{text[at:]}"
        first = rng.randint(0, max(0, len(text) - size))
        codes[i] = to_codes(text[first:first + size], size)
        states[i] = 0
        for kind, start, end in spans:
            start, end = max(start - first, 0), min(end - first, size)
            if start < end:
                states[i, start:end] = 2 * KINDS.index(kind) + 2
                states[i, start] -= 1
    return codes, states


def fit(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text", rounds: int = 600, seed: int = 0) -> CharTagger:
    """Train the network on the passages around the first sign of personal data in ``sample`` texts, chosen by hash."""
    text = whole_text(text_col)
    sign = F.regexp_instr(text, F.lit(f"(?i){SIGN.pattern}"))
    rows = docs.select(F.substring(text, F.greatest(sign - WINDOW, F.lit(1)), F.lit(2 * WINDOW)).alias("passage"), sign.alias("sign"))
    chosen = rows.where("sign > 0").select("passage").distinct().orderBy(F.xxhash64("passage"), "passage").limit(sample)
    tagger = CharTagger(len(KINDS), seed=seed)
    tagger.train(*labelled_windows(chosen.toArrow().column(0).to_pylist(), seed=seed), rounds=rounds, seed=seed)
    return tagger


def window_spans(states: np.ndarray, lead: np.ndarray, starts: list[int], sizes: list[int]) -> list[list[tuple[float, int, int, str]]]:
    """For each window its spans (score, start, end, kind), placed in the text, whose length ``sizes`` gives.

    A span that the window cuts off is left to the next window, which has it whole."""
    found = [[] for _ in starts]
    for row in np.flatnonzero(states.any(axis=1)).tolist():
        path = states[row]
        for start in np.flatnonzero(path % 2).tolist():
            end = start + 1
            while end < len(path) and path[end] == path[start] + 1:
                end += 1
            if start == 0 < starts[row] or end == len(path) < sizes[row] - starts[row]:
                continue
            found[row].append((float(lead[row, start:end].sum()), starts[row] + start, starts[row] + end, KINDS[path[start] // 2]))
    return found


def best_disjoint(spans: Iterable[tuple[float, int, int, str]]) -> list[Span]:
    """The disjoint spans with the highest total score; a span found in two windows counts with both scores."""
    merged: dict[Span, float] = {}
    for score, start, end, kind in spans:
        merged[kind, start, end] = merged.get((kind, start, end), 0.0) + score
    ordered = sorted(merged, key=lambda s: (s[2], s[1], s[0]))
    ends, best = [s[2] for s in ordered], [(0.0, None, 0)]  # total score, last span, what came before it
    for i, span in enumerate(ordered):
        before = bisect_right(ends, span[1], hi=i)
        taken = best[before][0] + merged[span]
        best.append((taken, span, before) if taken > best[i][0] else (best[i][0], None, i))
    chosen, at = [], len(ordered)
    while at:
        _, span, before = best[at]
        chosen += [span] if span else []
        at = before
    return chosen[::-1]


def _plausible(text: str, span: Span) -> bool:
    """Whether a span looks like its kind and is no part of a longer word or number."""
    kind, start, end = span
    form, least, most = FORMS[kind]
    inside = text[start:end]
    whole = not (text[start - 1:start] + inside[:1]).isalnum() or start == 0
    return whole and not text[end:end + 1].isalnum() and least <= len(_digits(inside)) <= most and form.fullmatch(inside) is not None


def find_in_texts(texts: list[str], tagger: CharTagger) -> list[list[dict]]:
    """All spans of each text, sorted by start, then kind."""
    by_rule = [find_by_rule(text) if SIGN.search(text) else [] for text in texts]
    places = [(i, at) for i, text in enumerate(texts) for at in sorted(
        {max(sign.start() // (WINDOW // 2) - k, 0) * (WINDOW // 2) for sign in SIGN.finditer(text) for k in (0, 1)})]
    found = [[] for _ in texts]
    for first in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[first:first + WINDOWS_AT_ONCE]
        states, lead = tagger.decode(np.stack([to_codes(texts[i][at:at + WINDOW], WINDOW) for i, at in part]))
        for (i, _), spans in zip(part, window_spans(states, lead, [at for _, at in part], [len(texts[i]) for i, _ in part]), strict=True):
            found[i] += spans
    result = []
    for text, rules, spans in zip(texts, by_rule, found, strict=True):
        taken = sorted((s, e) for _, s, e in rules)
        free = [s for s in spans if not any(a < s[2] and s[1] < b for a, b in taken)]
        added = [s for s in best_disjoint(free) if _plausible(text, s)]
        rows = [(*s, True) for s in rules] + [(*s, False) for s in added]
        result.append([dict(zip(("kind", "start", "end", "by_rule"), r, strict=True)) for r in sorted(rows, key=lambda r: (r[1], KINDS.index(r[0])))])
    return result


def find_private_data(docs: DataFrame, tagger: CharTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row: kind, start and end in code points, and whether a rule found the span.

    Spans found by rules always stay; the network's never overlap them.  A null text is an empty one."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(find_in_texts(batch.column(1).to_pylist(), tagger), kind)], names=["doc_id", "spans"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
