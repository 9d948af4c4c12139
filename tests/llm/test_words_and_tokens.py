"""Token alignment, spelling variants and personal data on small tables made for the tests, against brute force."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidecast.llm import alignment, private_data, spelling
from tidecast.llm.char_tagger import CharTagger
from tidecast.llm.tokens import by_size


@pytest.fixture(autouse=True)
def workers_find_the_package(spark):
    from tidecast.session import put_package_on_worker_path
    put_package_on_worker_path(spark)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghißé", k=rng.randint(1, 9))) for _ in range(80)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    return [*made, made[0], None, "", " ", "  two  spaces \n and\ta break", "the ▁ mark itself", "<s> </s> <|endoftext|> <0x41>", "中文 字\x00", "x" * 3000,
            "ends in a space ", "a ", "two at the end  ", "a line \n", "a line\n ",
            " ".join(rng.choices(words, k=20_000))]


def test_alignment_equals_brute_force(spark, odd_texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = Path(os.environ["TOKENIZER_DIR"])
    definition, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    a_bytes, (_, b_bytes) = alignment.byte_level_tokens(definition), alignment.piece_encoder(model)
    want, counts = {}, Counter()
    for i, text in enumerate(odd_texts):
        ids, spelt = [], f" {text}".encode()
        for tokens, found in ((a_bytes, a.encode(f" {text}", add_special_tokens=False).ids if text else []), (b_bytes, b.encode(text or ""))):
            ends = np.cumsum([len(tokens[t]) for t in found]).tolist()
            ids.append((found, ends, b"".join(tokens[t] for t in found) == spelt))
        (a_ids, a_ends, a_good), (b_ids, b_ends, b_good) = ids
        if not (a_good and b_good):
            want[i] = (0, 0, "", [])
            continue
        groups, links, at = [], [], (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            to = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, x[s:e])) for x, s, e in zip((a_ids, b_ids), at, to, strict=True)))
            links.append((a_ids[to[0] - 1], b_ids[to[1] - 1]))
            at = to
        want[i] = (len(a_ids), len(b_ids), ";".join(groups), links)
        counts.update(links)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3)
    aligned = alignment.align_documents(docs, definition, model)
    rated = alignment.rate_links(aligned, alignment.count_links(aligned)).collect()
    top = defaultdict(int)
    for (_, second), n in counts.items():
        top[second] = max(top[second], n)
    assert len(rated) == len(odd_texts)
    for r in rated:
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[k] == top[k[1]] for k in links), sum(counts[k] for k in links))
    empty = alignment.align_documents(docs.where("doc_id < 0"), definition, model)
    assert alignment.rate_links(empty, alignment.count_links(empty)).count() == 0


def test_aligning_new_words_takes_little_memory():
    folder, rng = Path(os.environ["TOKENIZER_DIR"]), random.Random(5)
    aligner = alignment.Aligner((folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes())
    texts = pa.array([" ".join("".join(rng.choices("abcdefghi", k=6)) for _ in range(500)) for _ in range(500)])
    tracemalloc.start()
    for part in by_size(pa.record_batch([texts], names=["text"]), text_column=0, most=alignment.BATCH_BYTES):
        aligner.align(part.column(0))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80_000_000


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("part", [1000, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "GROUP_PART", part)  # 3: even small groups are split over tasks
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "baaaaaa"}
    times = {w: rng.choice([1, 5, 6, 30, 200]) for w in sorted(words)}
    text = [w.upper() if i % 7 == 0 and w.isascii() else w for w, n in times.items() for i in range(n)]
    rng.shuffle(text)
    docs = spark.createDataFrame([(" ".join(text[i::9]),) for i in range(9)] + [(None,), ("",), ("12 , ×",)], "text string")
    frequent = {w: n for w, n in times.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in frequent if _one_edit(w, v)] for w in frequent}
    form = {}
    for w, n in frequent.items():
        best = min(near[w], key=lambda v: (-frequent[v], v), default=None)
        if best and frequent[best] >= 5 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), frequent.get(form.get(w))) for w, n in frequent.items()}
    assert form and any(root(w) != form.get(w, w) for w in frequent)
    assert spelling.group_variants(docs.limit(0)).count() == 0


PLAIN_RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_rules_equal_plain_patterns():
    rng = random.Random(4)
    # Made-up characters, numbers and addresses in no sensible order.
    pieces = ["a.b", "@", "x-1.org", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 123-4567", "+", " ", ".", "é", "\n", "٣", "007"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        want = []
        for kind, pattern in PLAIN_RULES.items():
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c in "0123456789"]
                doubled = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
                if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                        "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        assert private_data.find_by_rule(text) == sorted(want, key=lambda s: (s[1], private_data.KINDS.index(s[0])))
    assert private_data.find_by_rule("1" * 300_000 + "a" * 300_000) == []  # in linear time


def test_gradients_equal_differences():
    tagger, rng = CharTagger(2, units=3, seed=1), np.random.default_rng(0)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    codes, states = rng.integers(97, 103, (4, 7)), np.array([[0, 1, 2, 2, 0, 3, 4]] * 4)
    _, grads = tagger._gradients(codes, states)
    for name, w in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        losses = []
        for change in (1e-2, -2e-2):
            w[at] += change
            losses.append(tagger._gradients(codes, states)[0])
        w[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][at]) < 0.02 * max(1, abs(grads[name][at])), name


def test_the_network_adds_what_rules_miss(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    # Made-up personal data; the card number has a wrong check digit.
    hidden = ["9807915762804491", "jane.doe (at) example.org", "(017) 555-7713"]
    rows = [(i, f"{prose(30)} {rng.choice(['on 2024-03-01', 'mail a.b@c.org', 'v1.2.3', 'from 10.20.30.40'])} {prose(20)}") for i in range(200)]
    rows += [(1000 + i, f"{prose(20)} {h} {prose(20)}") for i, h in enumerate(hidden * 10)] + [(2000, None), (2001, ""), (2002, "7"), (2003, prose(20_000) + " a@b.cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: [(s.kind, s.start, s.end, s.by_rule) for s in r.spans] for r in private_data.find_private_data(docs, private_data.fit(docs)).collect()}
    texts = dict(rows)
    assert len(found) == len(rows) and found[2000] == found[2001] == found[2002] == []
    for i, text in texts.items():
        assert [s[:3] for s in found[i] if s[3]] == private_data.find_by_rule(text or "")
    caught = sum(any(texts[1000 + i][s:e] == h for _, s, e, _ in found[1000 + i]) for i, h in enumerate(hidden * 10))
    false = sum(not by_rule for i in range(200) for *_, by_rule in found[i])
    assert caught >= 24 and false <= 6


def test_windows_are_reconciled_by_total_score():
    spans = [(5.0, 0, 10, "card"), (4.0, 8, 14, "phone"), (4.0, 8, 14, "phone"), (1.0, 14, 20, "ip"), (2.0, 30, 40, "ip")]
    assert private_data.best_disjoint(spans) == [("phone", 8, 14), ("ip", 14, 20), ("ip", 30, 40)]
    assert private_data.best_disjoint([]) == []
