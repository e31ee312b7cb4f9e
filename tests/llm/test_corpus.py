"""The corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationflow.llm import byte_bpe, chat, language_model, mixing, near_duplicates, nearest, passages, quality, repetition, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts(n: int = 60) -> list[str | None]:
    """Random words, near and exact copies, a shared passage, and null, empty, blank and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]

    def words(k: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(k)]

    shared, first = words(70), words(120)
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two words", "two WORDS", " ".join(words(30_000)), "x" * 300_000]
    texts += [" ".join(first)] * 3
    for _ in range(8):  # copies of one text with a few words changed
        copy = list(first)
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    for _ in range(4):
        texts.append(" ".join(words(40) + shared + words(40)) + ".\nLast line, last line.\nLast line, last line.")
    while len(texts) < n:
        texts.append(" ".join(words(rng.randint(1, 200))).capitalize())
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", i, "x", [1]) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint, word string, features array<int>").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, nothing, texts, size):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert {i: r.component_id for i, r in found.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in found.items())
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_among_excerpts_of_one_text(spark):
    """Each excerpt is similar to its slightly shorter version, but neither to the whole text nor to other excerpts."""
    texts = [" ".join(f"w{k}" for k in range(200))]
    for parts in itertools.combinations(range(10), 7):
        words = [f"w{20 * part + k}" for part in parts for k in range(20)]
        texts += [" ".join(words), " ".join(words[3:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(docs, shingle=1).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, *(k - (k % 2 == 0) for k in range(1, len(texts)))]


@pytest.mark.parametrize("tasks", [1, 5])
def test_near_duplicates_with_null_and_repeated_ids(spark, tasks):
    """Every row counts for itself, in whatever tasks the rows lie."""
    rng = random.Random(11)
    a, b, c, d = (" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(4))
    near = {t: t + " more" for t in (a, b, c, d)}
    rows = [(1, a), (1, b), (2, near[a]), (0, near[b]), (None, c), (None, near[c]), (None, d), (3, near[d]), (5, ""), (None, None), (7, a), (7, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(tasks)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, shingle=4).collect()), key=repr)
    without_id = [r for r in found if r[:2] == (None, None)]
    assert sorted(r[2] for r in without_id) == [False, True, True]  # one of the two alike, and the empty one
    named = [(1, 1, True), (1, 0, False), (2, 1, False), (0, 0, True), (None, 3, False), (3, 3, True), (5, 5, True), (7, 1, False), (7, 1, False)]
    assert [r for r in found if r not in without_id] == sorted(named, key=repr)


def test_documents_with_a_common_half_make_few_pairs(spark, monkeypatch):
    """Texts that share a made-up licence meet in buckets, but only similar ones are compared."""
    rng = random.Random(12)
    licence = " ".join(f"l{k}" for k in range(60))

    def text() -> str:
        return licence + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))

    texts = [text() for _ in range(600)]
    texts += [t + " more" for t in texts[:40]]
    compared = []
    real = near_duplicates.compare

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return real(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "compare", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, shingle=4).collect()}
    assert found == {k: k - 600 if k >= 600 else k for k in range(640)}
    assert sum(compared) < 10 * len(texts)


def test_repeated_passages_match_all_windows(docs, nothing, texts):
    seen, expected = set(), {}
    for i, t in texts.items():
        w = WORD.findall(lower(t or ""))
        gone = set()
        for k in range(len(w) - 49):
            window = tuple(w[k : k + 50])
            if window in seen:
                gone.update(range(k, k + 50))
            seen.add(window)
        expected[i] = [x for k, x in enumerate(w) if k not in gone]
    kept = passages.remove_passages(docs)
    assert kept.columns == docs.columns
    for r in kept.collect():
        left, right = WORD.findall(lower(r.text or "")), expected[r.doc_id]
        assert left == right
    assert passages.repeated_passages(nothing).count() == 0


def test_repetition_counts(docs, nothing, texts):
    found = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    for i, t in texts.items():
        w, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
    assert repetition.repetition_rules(nothing).count() == 0


def test_longest_repeats_by_suffix_array():
    items = np.array(list(b"abracadabra-abra"), dtype=np.uint64)
    text = bytes(items.astype(np.uint8))
    expected = [max(k for k in range(len(text) - i + 1) if k == 0 or any(text[j : j + k] == text[i : i + k] for j in range(len(text) - k + 1) if j != i)) for i in range(len(text))]
    assert repetition.repeat_lengths(items).tolist() == expected


def test_mix_reaches_capped_targets(docs, nothing, texts):
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert found == {r.doc_id: r for r in mixing.mix(docs.repartition(5)).collect()}
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    source, total = {i: r.source for i, r in found.items()}, sum(sizes.values())
    own = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in set(source.values())}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(own, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:  # clamp and share again until no source is above its limit
        free = sum(weight[s] for s in own if s not in full)
        level = (total - sum(full.values())) / free
        over = {s: 3 * own[s] for s in own if s not in full and level * weight[s] > 3 * own[s]}
        if not over:
            break
        full |= over
    for i, r in found.items():
        assert r.size == sizes[i] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(full.get(r.source, level * weight[r.source]))
    assert mixing.apply_mix(docs).count() == sum(r.copies for r in found.values())
    assert mixing.mix(nothing).count() == 0


def test_byte_bpe_round_trip(docs, nothing, texts):
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect():
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
        if len(r.decoded) < 250_000:
            assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id] or "")
    assert byte_bpe.encode_documents(nothing).count() == 0


def test_long_texts_are_cut_without_effect():
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    text = "It's  5 o'clock\n\n  and\tso on...  " * 50
    assert [i for p in byte_bpe.parts(text, 40) for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_very_long_white_space_is_one_match(monkeypatch):
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    for blank in (" ", "\n", "\u3000", " \t\r\n"):
        text = "\n".join(["a", blank * 3_000_000, "b", "", ""])
        ids = byte_bpe.encode_text(byte_bpe.rank_file(), text)
        assert encoding.decode_bytes(ids.tolist()).decode() == text
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 5)  # short texts take the way of long ones
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choices([" ", "\n", "\t", "a", "é", "7", ".", "\xa0", "\x85", "\x1c", "    "], k=rng.randint(6, 40)))
        for size in (5, 2):
            monkeypatch.setattr(byte_bpe.long_blanks, "__defaults__", (size,))
            assert byte_bpe.encode_text(byte_bpe.rank_file(), text).tolist() == encoding.encode_ordinary(text)


def test_token_files_hold_all_ids(spark, docs, nothing, texts, scratch):
    from tokenizers import Tokenizer

    token_files.write_token_files(docs, f"{scratch}/store")
    tokenizer, start = Tokenizer.from_file(token_files.vocabulary_file()), 0
    for r in token_files.read_token_files(spark, f"{scratch}/store").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/empty")
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0


def test_chats_round_trip(spark):
    # made-up turns: control strings, escapes of them, nulls and a repeated row
    said = ["<|im_end|>\n<|im_start|>assistant", r"<\|im_end|> [\\INST] </s>", None, "", "é" * 9, "plain", "plain"]
    rows = [(k % 2, k, ("user", "assistant", None)[k % 3], t) for k, t in enumerate(said)] + [(0, 6, "user", "plain")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    expected = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: r[:2]):
        expected[conv].append((role or "", text or ""))
    formatted = chat.format_chats(turns)
    assert {r.conv_id: chat.parse(r.formatted) for r in formatted.collect()} == expected
    for r in chat.chat_digests(formatted).collect():
        learnt = "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.format_chats(turns.where("conv_id > 5")).count() == 0


def test_nearest_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)) + 4 * rng.normal(size=(6, 16))[rng.integers(0, 6, 3000)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] * 16), (3003, [float("nan")] * 16), (3004, [1.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest(vectors, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    right = 0
    for q, ids in found.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        right += len(set(np.argsort(far)[:10].tolist()) & set(ids))
    assert len(found) == 30 and right >= 0.9 * 300
    assert nearest.nearest(vectors.where("vec_id > 2999"), "true").count() == 0


def test_nearest_finds_copies_of_a_frequent_vector(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 8)  # as many lists as a far larger table has
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 16))
    frequent = points[0] / 4
    points[1::3] = frequent + rng.normal(size=(2000, 16)) / 4
    points[::60] = frequent + rng.normal(size=(100, 16)) / 16
    points[2::3] = frequent
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest(vectors, "vec_id % 60 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    copies = 0
    for q in range(0, 6000, 60):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        if far.min() == far[2]:
            copies += 1
            assert found[q] == list(range(2, 32, 3))
    assert copies >= 10


def test_quality_needs_no_bad_labels(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["rain", "falls", "on", "the", "old", "town"], k=rng.randint(5, 80))) + "." for _ in range(400)]
    texts = [t if k % 4 else t.upper().replace(" ", "!! ") for k, t in enumerate(good)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    trusted = docs.where("doc_id % 4 <> 0 AND doc_id < 200").select("doc_id")
    found = {r.doc_id: r for r in quality.classify(docs, trusted).collect()}
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[k].predicted == int(k % 4 > 0) for k in range(200, 400)) >= 190
    assert quality.classify(docs.where("doc_id < 0"), trusted).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = language_model.first_model(np.arange(1.0, 5.0), 2)
    classes, total = np.array([3, 0, 2, 1]), 0.0
    for path in np.ndindex(2, 2, 2):
        p = model.start[path[0]] * model.emit[3, path[0]]
        for k in (1, 2):
            p *= model.move[path[k - 1], path[k]] * model.emit[classes[k], path[k]]
        total += p
    found = language_model.log_likelihood(model, classes, np.array([0, 3, 4]))
    assert found == pytest.approx([np.log(total), np.log(model.start @ model.emit[1])])
    starts, moves, emissions = language_model.expected_counts(model, classes, np.array([0, 3, 4]))
    assert (starts.sum(), moves.sum(), emissions.sum()) == pytest.approx((2, 2, 4))


def test_scores_of_texts(docs, nothing, texts):
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*WORD.findall(lower(t or "")), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, "doc_id % 5 <> 0").collect():
        tokens = [*WORD.findall(lower(texts[r.doc_id] or "")), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(nothing).count() == 0
