"""The methods behind the text operators against plain definitions, and all of them in a row."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest

from tidecast.llm import packing, syncmers, token_files, toxicity


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_package(spark):
    from tidecast.session import put_package_on_worker_path
    put_package_on_worker_path(spark)


def test_anchors_have_their_smallest_part_at_an_end():
    text = "".join(random.Random(1).choices("abcdé 中😀", k=3000))
    codes = np.array([*map(ord, text)], dtype=np.uint64)
    parts = [int(syncmers._window_hash(codes[i:i + syncmers.S], syncmers.S)[0]) for i in range(len(text) - syncmers.S + 1)]
    inner = syncmers.K - syncmers.S + 1
    want = [i for i in range(len(text) - syncmers.K + 1) if min(parts[i:i + inner]) in (parts[i], parts[i + inner - 1])]
    positions, hashes = syncmers.anchors(text)
    assert positions.tolist() == want
    # The same passage has the same anchors behind another beginning.
    assert set(hashes.tolist()) <= set(syncmers.anchors(f"other words {text}")[1].tolist())


def test_the_edited_copy_borrows_from_the_next_document(spark):
    rng = random.Random(2)
    texts = {i: "".join(rng.choices("abc é中", k=rng.choice([0, 1, 2, 50, 900]))) for i in rng.sample(range(1000), 60)}
    order = sorted(texts, reverse=True)
    want = {}
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        n = len(texts[i]) // 3
        want[i] = hashlib.sha256((texts[i][:len(texts[i]) - n] + texts[following][:n]).encode()).hexdigest()
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.edited_sha256 for r in syncmers.compare_neighbours(docs, 4).collect()} == want


def test_token_files_hold_the_ids_of_the_library(spark, tmp_path):
    from tokenizers import Tokenizer
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(definition)
    rng = random.Random(3)
    texts = ["".join(rng.choices(["the ", "word", " é", "\n", "7", "中", "😀", ". ", "\t"], k=rng.choice([0, 5, 400]))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = token_files.read_tokens(token_files.write_tokens(docs, definition, str(tmp_path / "tokens"), 3)).collect()
    found = {r.doc_id: np.frombuffer(r.tokens, dtype="<u4").tolist() for r in rows}
    assert found == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_cuts_cost_least():
    rng = np.random.default_rng(4)
    for length in (8, 12, 16):
        for total in (1, 7, 30, 61):
            sentences, documents = (np.flatnonzero(rng.random(total + 1) < share) for share in (0.2, 0.05))
            penalty = {p: packing.WORD_CUT for p in range(total + 1) if p % length == 0 or p >= total - length}
            penalty |= dict.fromkeys(sentences.tolist(), packing.SENTENCE_CUT) | dict.fromkeys([0, total, *documents.tolist()], 0)

            def cost(start, end):
                size = end - start
                return penalty[end] + (0 if size & (size - 1) == 0 else length - size)

            least = {0: 0}
            for end in sorted(penalty)[1:]:
                least[end] = min(least[start] + cost(start, end) for start in least if end - start <= length)
            cuts = packing.cut_stream(total, documents, sentences, length).tolist()
            assert (cuts[0], cuts[-1]) == (0, total) and max(np.diff(cuts)) <= length
            assert sum(map(cost, cuts, cuts[1:])) == least[total]


def test_segments_are_the_maximal_ones():
    def best_first(scores, start, end):
        """The segment with the highest total, then those beside it."""
        totals = {(a, b): sum(scores[a:b + 1]) for a in range(start, end) for b in range(a, end)}
        if not totals or max(totals.values()) <= 0:
            return []
        a, b = max(totals, key=totals.get)
        return [*best_first(scores, start, a), (a, b), *best_first(scores, b + 1, end)]

    rng = random.Random(5)
    for _ in range(150):
        scores = [rng.uniform(0.1, 3) if rng.random() < 0.4 else -0.7 for _ in range(rng.randint(0, 25))]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 0.7)
        assert [(a, b) for a, b, _ in found] == best_first(scores, 0, len(scores))
        assert all(abs(total - sum(scores[a:b + 1])) < 1e-9 for a, b, total in found)


def test_the_pipeline_packs_what_is_good_and_new(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(6)  # invented texts; "grumf", "snark" and "blorp" stand for insults
    plain = [f"word{i}" for i in range(3000)]
    footer = "All of these pages end in this same line."
    rows = [(i, " ".join(rng.sample(plain, 60) + (["grumf", "snark", "blorp"] if i % 5 == 0 else [])) + f"\n{footer}") for i in range(500)]
    rows += [(1000 + i, rows[i][1]) for i in range(1, 5)] + [(2000, "too short"), (2001, None), (2002, "")]
    rows.append((3000, " ".join(rng.sample(plain, 60)) + f"\n{footer}"))  # the last document with the line keeps it
    spark.createDataFrame([(i, t, f"site{i % 7}", "en", len(t or "")) for i, t in rows],
                          "doc_id long, text string, source string, lang string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {i for i in range(500) if i % 5} | {3000}
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    one = b"".join(bytes(p.tokens) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 7)
    assert library.decode(np.frombuffer(one, dtype="<u4")[:-1].tolist()) == rows[7][1].removesuffix(f"\n{footer}")
