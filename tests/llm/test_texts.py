"""Operators on single texts: coding, surrogates, quality and rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prudentia.llm import bpe, quality, rules, surrogates
from tests.llm.conftest import prose

KEY = b"k" * 32


def test_tree_concatenation_equals_encoding_at_once(monkeypatch):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(bpe, "PIECE_BYTES", 256)
    codec, rng = bpe.codec(bpe.vocabulary_path()), random.Random(1)
    for alphabet in ("abcdefgh", "aab", " \n\t ab", "01'a'stvre ll", "éñ漢😀a ", "!?'s're## ", "\x0b\x85\xa0 x", "x"):
        for end in ("", bpe.END_OF_TEXT):
            text = "".join(rng.choices(alphabet, k=1500)) + end + "".join(rng.choices(alphabet, k=700))
            ids = codec.encode(text)
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == text


def test_round_trip_of_odd_rows(docs):
    rows = docs.select("text", bpe.encode_text("text").alias("code"), bpe.round_trip("text").alias("both")).collect()
    assert len(rows) == 14
    for r in rows:
        assert r.both.decoded == (r.text or "") and r.code.ids == r.both.ids and len(r.code.ids) == 4 * r.code.n_tokens
    assert docs.limit(0).select(bpe.encode_text("text")).count() == 0


def test_permutation_moves_every_value_and_keeps_them_apart():
    for n in (2, 3, 10, 97, 260):
        moved = [surrogates.permuted(i, n, KEY, b"t") for i in range(n)]
        assert sorted(moved) == list(range(n)) and all(i != m for i, m in enumerate(moved))


# All personal data below is made up for the test.
@pytest.mark.parametrize(
    "found",
    ["+1 (743) 555-3824", "227.5.221.1", "4785380592391139", "4111 1111 1111 1111", "hein.19@mail5.example.com", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "123-45-6789"],
)
def test_surrogates_keep_the_form_and_nothing_else(found):
    lead = 'token = "' if len(found) == 40 else "see "
    text = f"{lead}{found}\" 27.65.93.188 and again {lead}{found}"
    new, n = surrogates.replaced(text, KEY)
    assert n == 3 and found not in new and "27.65.93.188" not in new
    other = new[len(lead) : new.index('"', len(lead))]
    assert new.count(other) == 2
    if "@" not in found and found.count(".") != 3:
        assert re.sub(r"[0-9a-f]", "0", other) == re.sub(r"[0-9a-f]", "0", found)


def test_names_keep_gender_script_and_reference():
    new, _ = surrogates.replaced("Mrs. Anna Smith met Mr. John Smith. Smith left. г-жа Анна Петрова", KEY)
    names = re.findall(r"(?:Mrs|Mr|г-жа)\.? (\w+) (\w+)", new)
    assert names[0][0][-1] == "a" and names[1][0][-1] == "o" and names[0][1] == names[1][1]
    assert f"{names[0][1]} left" in new and re.fullmatch("[а-яА-Я]+", "".join(names[2]))
    assert not re.search("Smith|Anna|John|Петрова", new)


def test_names_are_distinct_and_alike_in_all_documents():
    # Made-up names in three scripts, many more than draws by chance could keep apart.
    rng = random.Random(3)
    words = {"".join(rng.choices(letters, k=rng.randint(2, 9))).capitalize() for letters in ("abcdeinorst", "éøłaeiz'", "абвгдеиноя", "αβγδειν") for _ in range(5000)}
    words = {w for w in words if w[0].isalpha()}
    new = {surrogates._name(w, gender, KEY) for w in words for gender in (None, "f", "m", "")}
    assert len(new) == 4 * len({w.casefold() for w in words})
    assert not any(surrogates._name(w, None, KEY) == w for w in words)
    alone, _ = surrogates.replaced("Mr. Smith", KEY)
    others, _ = surrogates.replaced("Mrs. Anna Smith and Dr. John Smith saw " + alone.removeprefix("Mr. "), KEY)
    assert others.count(alone.removeprefix("Mr. ")) == 3
    given, _ = surrogates.replaced("Mrs. Anna", KEY)
    assert given.removeprefix("Mrs. ") in others


def test_clean_and_odd_texts_stay(docs):
    rows = docs.select("text", surrogates.with_surrogates("text", "k").alias("new")).collect()
    assert all(r.new.text == r.text and r.new.n_replaced == 0 for r in rows)


def test_quality_is_learned_from_positives_only():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (3000, 4)), rng.normal(4, 1, (900, 4))
    hidden = rng.normal(0, 1, (2100, 4))
    model = quality.fit(good[:1500], np.concatenate([hidden, bad]))
    assert 0.6 < quality.class_prior(good[:1500], np.concatenate([hidden, bad])) < 0.85
    assert (model.scores(good[1500:]) >= 0.5).mean() > 0.97 and (model.scores(bad) >= 0.5).mean() < 0.05


def test_held_out_quality(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = quality.scored_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert scored.count() == 1000 and right > 0.95


def test_quality_without_labels_or_documents(docs):
    none = docs.limit(0).select("doc_id", F.lit(1).alias("quality"))
    model = quality.train(docs, none)
    assert {r[0] for r in docs.select(quality.quality("text", model)).collect()} == {0.5}
    assert docs.limit(0).select(quality.quality("text", model)).count() == 0


def counts(text: str | None) -> tuple[int, ...]:
    """The rules' counts, one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_plain_counting(docs):
    for r in rules.with_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)


def test_votes_tell_junk_from_prose(spark):
    # The junk is made up: words with symbols attached.
    rows = [(i, prose(i, 200)) for i in range(60)] + [(100 + i, " ".join(w + "***" for w in prose(i, 200).split())) for i in range(12)]
    got = rules.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.p_good >= 0.5} == set(range(60))
    assert rules.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(
    ("text", "gone"),
    [
        ("Mrs. Anna Maria Smith left.", ("Anna", "Maria", "Smith")),
        ("Then Mr. John R. Smith and his wife came", ("John", "Smith")),
        ("Dr. van der Berg said", ("Berg",)),
        ("Dr. 田中 さん", ("田中",)),
        ("pay to DE89 3704 0044 0532 0130 00 now", ("3704", "0532 0130")),
        ("host 2001:db8::8a2e:370:7334 or fe80:0:0:0:0:0:0:1", ("db8::8a2e", "fe80:0:0")),
    ],
)
def test_whole_names_accounts_and_addresses_go(text, gone):
    """Made-up mentions; the account is a documentation example."""
    new, n = surrogates.replaced(text, KEY)
    assert n and not any(g in new for g in gone)
    assert surrogates.replaced("at 12:30:45 std::vector a::b van", KEY) == ("at 12:30:45 std::vector a::b van", 0)


def test_account_numbers_keep_country_and_check_digits():
    new, _ = surrogates.replaced("DE89370400440532013000", KEY)
    assert new[:2] == "DE" and len(new) == 22 and int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1
    same = {surrogates.replaced(a, KEY)[0] for a in ("2001:db8::1", "2001:0db8:0:0:0:0:0:1")}
    assert len(same) == 1
