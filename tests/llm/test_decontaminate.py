import random
import tracemalloc

import pytest

from adpulse.llm import decontaminate
from adpulse.llm.decontaminate import EDITED_LENGTH, EDIT_RATE, benchmark_leaks, normalized

SYLLABLES = ["ka", "lo", "min", "ter", "us", "po", "ril"]


def words(rng, count):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count))


def fewest_edits(passage, text):
    """Edits between a passage and the part of a text most like it, cell by cell."""
    above = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        row = [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j - 1] + (p != t), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], ["q"], [letters[at], "q"]])
    return "".join(letters)


@pytest.fixture(scope="module")
def corpus():
    """Made-up passages, and texts that hold some of them, changed more or less; a phrase recurs in both."""
    rng = random.Random(11)
    phrase = words(rng, 5)
    passages = [words(rng, rng.randint(8, 14)) + " " + phrase * (i % 2) for i in range(8)] + [words(rng, 2)]
    texts = ["", None, phrase, (phrase + " ") * 8]
    for _ in range(16):
        held = [edited(rng, rng.choice(passages), rng.randint(0, 5)) for _ in range(rng.randint(0, 2))]
        texts.append(" ".join([words(rng, 6), *held, phrase, words(rng, 3)]))
    return passages, texts


def test_leaks_equal_brute_force(spark, corpus):
    passages, texts = corpus
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {tuple(x) for x in r.leaks} for r in benchmark_leaks(docs, spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")).collect()}
    want = {i: set() for i in range(len(texts))}
    for i, t in enumerate(texts):
        text = normalized((t or "").encode())
        for item, passage in enumerate(normalized(p.encode()) for p in passages):
            if len(passage) < EDITED_LENGTH:
                if b" " + passage + b" " in b" " + text + b" ":
                    want[i].add((item, 0))
            elif (edits := fewest_edits(passage, text)) <= int(len(passage) * EDIT_RATE):
                want[i].add((item, edits))
    assert got == want
    assert {e for leaks in want.values() for _, e in leaks} >= {0, 1, 2}


def search(passages, texts):
    found = [{} for _ in texts]
    decontaminate._look_up(decontaminate.PassageIndex(passages), list(enumerate(texts)), found)
    return found


def test_small_slices_find_the_same(corpus, monkeypatch):
    passages = [(i, normalized(p.encode())) for i, p in enumerate(corpus[0])]
    texts = [normalized((t or "").encode()) for t in corpus[1]]
    whole = search(passages, texts)
    monkeypatch.setattr(decontaminate, "MATCHES", 37)
    assert search(passages, texts) == whole


def test_a_phrase_shared_by_many_passages_needs_bounded_memory(monkeypatch):
    """Each text has hundreds of thousands of matches; a longer one takes no more memory."""
    rng = random.Random(12)
    phrase = words(rng, 9)
    passages = [(i, normalized(f"{words(rng, 8)} {phrase}".encode())) for i in range(300)]
    monkeypatch.setattr(decontaminate, "MATCHES", 1 << 16)
    peaks = []
    for times in (100, 400):
        tracemalloc.start()
        search(passages, [normalized((phrase + " ").encode() * times)])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]
