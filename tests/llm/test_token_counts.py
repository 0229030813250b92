import os
import random

from tokenizers import Tokenizer

from corpus_texts import ODD_TEXTS, documents, sentence
from window_metrics.llm.token_counts import count_text, token_counts
from window_metrics.llm.tokens import WordCache

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer(spark):
    texts = [*ODD_TEXTS, sentence(random.Random(1), 20_000)]
    tokenizer = Tokenizer.from_file(PATH)
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "").ids), n > 100) for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts(documents(spark, texts), PATH, 100).collect())) == expected


def test_small_chunks_join_at_true_boundaries():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\xa0", "　", "\x1c", "'re", "'s", "x", "word", "12", "!?", "é", "🙂", "<|endoftext|>", "a" * 50]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)]
    counts, tokenizer = WordCache(PATH, len), Tokenizer.from_file(PATH)
    for text in texts:
        assert count_text(counts, text, chunk=16, overlap=3) == len(tokenizer.encode(text).ids), repr(text)


def test_no_documents(spark):
    assert token_counts(documents(spark, []), PATH, 100).count() == 0
