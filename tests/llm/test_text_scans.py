"""Operators that look at one document at a time, against plain versions."""

import base64
import os
import random
import re

from persona_spark.llm import decontamination, imatch, jobs, longest_match, personal_data

PATTERNS = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(?:\.[0-9]+){3}",
            2: r"[0-9](?:[ -]?[0-9])+", 3: r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_format_spans_equal_plain_patterns():
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choice("0123 .-+@a1(%") for _ in range(40))
        assert personal_data.format_spans(text) == plain_spans(text)
    assert personal_data.format_spans("1" * 100_000 + "a" * 100_000 + "@") == []


def test_every_kind_of_personal_data_has_its_own_count(spark, documents, tmp_path):
    # Made-up addresses and numbers.
    texts = ["ann@example.org, bob@example.org or cem@example.org", "10.0.0.1 and 10.0.0.2", "4111 1111 1111 1111", "+1 (200) 555-0100",
             "4111 1111 1111 1111 of ann@example.org at 10.0.0.1", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows] == [
        (3, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 1, 1, 0), (0, 0, 0, 0)]


def test_contexts_reveal_identifiers_without_a_standard_format(documents):
    # Made-up phone numbers; the last one lacks the country code that the format asks for.
    texts = [f"Reach me by phone at +1 ({200 + i}) 555-01{i:02d} today" for i in range(12)]
    texts += ["Reach me by phone at 555-0199 today", None, "", "item number 555-0198 sold out"]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert [tuple(s) for s in rows[12]["spans"]] == [(21, 3, 29)] and not rows[12]["format_spans"]
    assert not rows[13]["spans"] and not rows[14]["spans"] and not rows[15]["spans"]
    assert all(r["format_spans"] == r["spans"] for i, r in rows.items() if i < 12)
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_contexts_reveal_spaced_numbers_and_addresses_without_digits(documents):
    # Made-up phone numbers and addresses.
    texts = [f"Reach me by phone at +1 ({200 + i}) 555-01{i:02d} today" for i in range(12)]
    texts += [f"Please write an e-mail to {name}@example.org soon" for name in "ann bob cem dan eva fay gus hal".split()]
    hidden = {"Reach me by phone at {} today": ["614 555 8001", "(614) 555-8001", "61455 80012"],
              "Please write an e-mail to {} soon": ["ann[at]example.org", "bob(at)example(dot)org"]}
    want = {len(texts) + i: x for i, x in enumerate((t.format(x), x, kind) for (t, found), kind in zip(hidden.items(), (3, 0)) for x in found)}
    texts += [text for text, _, _ in want.values()] + ["Reach me by phone at well-known today", "in 614 555 8001 parts"]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    for i, (text, found, kind) in want.items():
        assert [tuple(s) for s in rows[i]["spans"]] == [(text.index(found), kind, text.index(found) + len(found))]
    assert not rows[len(texts) - 2]["spans"] and not rows[len(texts) - 1]["spans"]
    assert not list(personal_data.identifiers("1" * 100_000 + " " + "a" * 100_000 + "-" * 100_000, []))


def test_counts_equal_greedy_longest_match(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = {base64.b64decode(line.split()[0]) for line in f}

    def greedy(word):
        n = 0
        while word:
            word = word[max(i for i in range(1, min(len(word), 130) + 1) if word[:i] in vocabulary):]
            n += 1
        return n

    texts = [None, "", " ", "The quick  brown fox", "naïve Übergröße\n\tπ≈3.14159", "x" * 3000]
    got = {r["doc_id"]: r["n_tokens"] for r in longest_match.count_tokens(documents(texts)).collect()}
    assert got == {i: sum(greedy(w) for w in re.findall(rb"^[^ ]+| [^ ]*", (t or "").encode())) for i, t in enumerate(texts)}


def test_word_pieces_with_continuations_and_unknown_words():
    counter = longest_match.LongestMatchCounter([b"a", b"abcd", b"b"], [b"b", b"bcx", b"c", b"d"])
    assert [counter[w] for w in ("abcd", "abc", "abcx", "bd", "", "az", "abcdd")] == [1, 3, 2, 2, 0, 1, 2]


def test_passages_are_found_with_a_few_edits(spark, documents):
    pick = random.Random(4)
    passages = [" ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 9))) for _ in range(30)) for _ in range(5)]
    benchmark = spark.createDataFrame([*enumerate(passages), (8, None), (9, "tiny"), (10, "")], "item_id long, text string")
    edited = passages[1][:40] + "x" + passages[1][41:90] + passages[1][92:] + "."
    texts = ["start " + passages[0].upper() + " end", edited, passages[2][:60], None, "", passages[3] + "\n" + passages[4], passages[0][::-1]]
    rows = decontamination.find_passages(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in rows} == {(0, 0): 0, (1, 1): 3, (5, 3): 0, (5, 4): 0}
    exact = next(r for r in rows if r["doc_id"] == 0)
    assert (exact["start"], exact["end"]) == (6, 6 + len(passages[0]))
    kept = decontamination.drop_documents_with_passages(documents(texts), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 6] and kept.columns == documents([]).columns


def plain_edits(passage, text):
    """Fewest edits between the passage and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_passages_equal_plain_edit_distance():
    pick = random.Random(8)
    for _ in range(150):
        passage = "".join(pick.choice("abcd ") for _ in range(60)).strip() + "x"
        edited = list(passage)
        for _ in range(pick.randrange(4)):
            edited[pick.randrange(len(edited))] = pick.choice(["", "z", "ab"])
        text = "".join(pick.choice("abcd") for _ in range(30)) + "".join(edited) + "".join(pick.choice("abcd") for _ in range(30))
        index = decontamination.PassageIndex([5], [decontamination.code_points(passage)], 0.08)
        found = index.matches(decontamination.code_points(text))
        edits = plain_edits(passage, text)
        assert (min(e for *_, e in found) == edits) if edits <= index.edits[0] else not found


def test_passages_of_one_repeated_character_are_found_fast():
    index = decontamination.PassageIndex([5], [decontamination.code_points("-" * 80)], 0.08)
    assert index.matches(decontamination.code_points("-" * 20_000))[0] == (5, 0, 80, 0)


def test_fingerprints_follow_the_descending_order(documents):
    pick = random.Random(6)
    words = [f"term{i}" for i in range(300)]
    texts = [None, "", "x", *[" ".join(pick.sample(words, 60)) for _ in range(60)]]
    texts.append(texts[5])
    got = {r["doc_id"]: r for r in imatch.fingerprint_documents(documents(texts), 0.01, 0.5).collect()}
    import hashlib
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
    assert got[5]["fingerprint"] == got[63]["fingerprint"] != got[6]["fingerprint"]
    alike = [(got[i]["near_edited"], got[i]["near_next"]) for i in range(4, 63)]
    assert sum(a for a, _ in alike) > 2 * sum(b for _, b in alike)
    assert imatch.fingerprint_documents(documents([])).count() == 0
