import random

from corpus_texts import ODD_TEXTS, documents, sentence, with_odd_ids
from window_metrics.llm.decontamination import alignment, contaminated


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def plain_alignment(item, passage):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / len(item)


def test_alignment_equals_the_whole_table():
    rng = random.Random(1)
    for _ in range(300):
        item, passage = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        assert alignment(item, passage) == plain_alignment(item, passage)


def test_copies_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)
    tests = [sentence(rng, 40) for _ in range(6)]
    edited = tests[1].split()
    del edited[7]
    edited[20:20] = ["added", "words"]
    edited[30] = "changed"
    clean = [sentence(rng, 300) for _ in range(20)]
    common = tests[5].split()[:6]  # in most documents, so no evidence by itself
    clean = [f"{text} {' '.join(common)} {text[:50]}" for text in clean]
    leaks = [f"{clean[0]} {tests[0].upper()} {clean[1]}", f"{clean[2]}\n{' '.join(edited)}", f"{tests[2]} {clean[3]} {tests[3]}", tests[5]]
    found = contaminated(documents(spark, [*clean, *leaks]), items(spark, tests)).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(20, 0), (21, 1), (22, 2), (22, 3), (23, 5)}
    assert all(row["score"] == 1 for row in found if row["item_id"] != 1)


def test_widespread_edited_copies_are_found(spark):
    rng = random.Random(3)
    item = sentence(rng, 40)
    edited = item.split()
    edited[20] = "changed"
    half = item.split()[:24]
    texts = [item, *(f"{sentence(rng, 60)} {' '.join(edited)} {sentence(rng, 60)}" for _ in range(30)), *(f"{sentence(rng, 9)} {' '.join(half)}" for _ in range(300))]
    found = {row["doc_id"]: row["score"] for row in contaminated(documents(spark, texts), items(spark, [item])).collect()}
    assert found == {0: 1.0} | dict.fromkeys(range(1, 31), 0.95) | dict.fromkeys(range(31, 331), 0.6)


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    rng = random.Random(6)
    tests = [sentence(rng, words) for words in (9, 15, 40, 40, 59)]
    texts = []
    for number in range(200):
        words = rng.choice(tests).split()
        if number < 20:  # evenly spread changes leave the shortest equal runs
            words = [f"new{at}" if at % (3 + number % 3) == 2 else word for at, word in enumerate(words)]
        for _ in range(rng.randrange(1 + len(words) // 3) if number >= 20 else 0):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([["changed"], [], ["added", words[at]]])
        texts.append(f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}")
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(tests):
            score = alignment(item.split(), text.split())
            if score >= 0.5:
                expected[i, j] = score
    found = {(row["doc_id"], row["item_id"]): row["score"] for row in contaminated(documents(spark, texts), items(spark, tests)).collect()}
    assert found == expected
    assert 50 < len(found) < 200


def test_short_items_match_whole(spark):
    texts = ["one two three four", "zero one two three four five six", "one two three", "one two x three four"]
    found = contaminated(documents(spark, texts), items(spark, ["one two three four", "two three", "one two"])).collect()
    assert {(row["doc_id"], row["item_id"], row["score"]) for row in found} == {(0, 0, 1.0), (1, 0, 1.0)}


def test_odd_and_no_rows(spark):
    whole = items(spark, [None, "", "one two", "same words here and two more"])
    assert contaminated(with_odd_ids(spark, ODD_TEXTS), whole).count() == 0
    assert contaminated(documents(spark, []), whole).count() == 0
    assert contaminated(documents(spark, ODD_TEXTS), items(spark, [])).count() == 0
