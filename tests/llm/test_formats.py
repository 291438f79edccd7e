"""Token records, fingerprints and chat formats as exact round trips."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from vitrine.llm import chat, fingerprints, token_records
from vitrine.llm.templates import TemplateError, compile_template, fold, parse

TEXTS = ["The end.", None, "", "it's X² Ⅷ. ΑΣ. ΌΣΟΣ, İx. a\x1cb  c. é. e\u0301 .", "<|endoftext|>. <|ENDOFTEXT|>, a.b. 12. ½, A_B.\tq,\r\n.", "long " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_records_hold_what_the_tokenizer_says(spark, tokenizer):
    from tokenizers import Tokenizer

    rows = [(7 * k % 6, text, "x") for k, text in enumerate(TEXTS)]
    got = token_records.token_digests(spark.createDataFrame([*rows, (None, "a", "x")], "doc_id long, text string, start string"), tokenizer, 2).collect()
    own, start, want = Tokenizer.from_file(tokenizer), 0, []
    for key, text, _ in [(None, "a", "x"), *sorted(rows)]:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_records.token_digests(spark.createDataFrame([], "doc_id long, text string"), tokenizer, 2).count() == 0


def test_damaged_records_are_refused():
    record = token_records.frame(b"payload")
    assert list(token_records.records(io.BytesIO(record * 2))) == [b"payload"] * 2
    for at in (0, 9, 14, len(record) - 1):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            list(token_records.records(io.BytesIO(broken)))


def test_fingerprints_follow_similarity():
    draw = np.random.default_rng(0)
    texts = [" ".join(f"{chr(97 + k)}{n}" for n in draw.integers(0, 500, 400)) for k in range(8)]
    prints = pd.Series([fingerprints.digest(text) for text in texts])
    edited = pd.Series([fingerprints.digest(text.replace(" ", " and ", 3)) for text in texts])
    assert (fingerprints.likeness(prints, edited) > 0.7).all() and (fingerprints.likeness(prints, prints) == 1).all()
    assert (fingerprints.likeness(prints, edited[::-1].reset_index(drop=True)) < 0.5).all()
    assert fingerprints.digest(None) == fingerprints.digest("") and np.isnan(fingerprints.likeness(pd.Series([None]), pd.Series(["00"]))).all()


def test_triplets_are_counted_alike_in_pieces_of_any_size(monkeypatch):
    whole = fingerprints.triplet_counts(bytes(range(250)) * 3)
    monkeypatch.setattr(fingerprints, "PIECE", 64)
    assert (fingerprints.triplet_counts(bytes(range(250)) * 3) == whole).all()


@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "/", "s>", "[", "I", "x", "\n"])).map("".join))
def test_escaped_text_holds_no_control_string_and_comes_back(text):
    safe = chat.escaper()(text)
    assert chat.unescape(safe) == text and not any(control in safe for control in chat.CONTROLS)


def test_conversations_come_back(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 40)
    # turns made up for this test; some hold the template's own strings
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, None, None), (2, 0, "assistant", "a\\b" * 30),
             (2, None, "assistant", "é"), (2, 0, "assistant", "a\\b" * 30), (None, 0, "user", "")]
    table = spark.createDataFrame([(*turn, "extra") for turn in turns], "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for key in (1, 2, None):
        own = sorted((t for t in turns if t[0] == key), key=order)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        assert (got[key].n_turns, got[key].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_template_language():
    filters = {"up": str.upper}
    source = "{{ 'a' + 'b' | up }}{% for m in messages %}{% if m.role == 'x' and not loop.last %}1{% elif m.role in 'yz' %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}3{% endif %}{% endfor %}{% if false %}never{% endif %}"
    pieces = list(compile_template(source, filters)([{"role": "x"}, {"role": "y", "text": "T"}, {"role": "x"}]))
    assert pieces == [("aB", False), ("1", False), ("T", True), ("3", False)]
    assert len(fold(parse(source, filters), filters).parts) == 2  # what is constant is one text, and the dead branch is gone
    for broken in ("{% for m in other %}{% endfor %}", "{{ a.b( }}", "{{ x | nothing }}", "{% if a %}", "{{ 1 ; 2 }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(broken, filters)
    assert list(compile_template("{{ m.__class__ }}", filters)([])) == [("", False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_on_any_text(tokenizer, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(tokenizer), name)
    coder, own = token_records.Encoder(path), Tokenizer.from_file(path)
    assert coder.by_word == (name == "word_bpe_49k.json")
    draw = random.Random(8)
    marks = [*"aB1,.'\n\t |-sS\u00e9\u0130\u0131\u00df\u03a3\u00b2\u0301\u0307\u00a0\u3000\u65e5\u0e01\u01c5", "'s", "ing", " the ", "<|endoftext|>", "\U0001f600"]
    texts = ["\u0130.", "\u0130, x", "A\u0301.", "It's.", ""]
    texts += ["".join(draw.choice(marks) if draw.random() < 0.9 else chr(draw.choice([draw.randrange(32, 0x250), draw.randrange(0x250, 0xD800)])) for _ in range(draw.randrange(1, 20))) for _ in range(20_000)]
    wrong = [t for t, ids in zip(texts, coder.encode(texts), strict=True) if np.frombuffer(ids, coder.kind).tolist() != own.encode(t, add_special_tokens=False).ids]
    assert not wrong, wrong[:5]
