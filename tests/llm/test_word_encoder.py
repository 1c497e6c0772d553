import random

from tokenizers import Tokenizer

from carelens.llm.tokens import WordEncoder, vocabulary_path

# Made up for the test: what could join, part or fold differently when words are encoded alone.
PARTS = ["a", "B", "'s", ".", "))", "#", "?!", " ", "\n", " ", "|", "<|endoftext|>", "1", "é", "́", "J", "̌", "中", "\0"]


def test_words_encode_as_in_their_text():
    encoder, plain = WordEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    draw = random.Random(3)
    texts = ["", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(3000))]
    found = encoder.encode([t.encode() for t in texts])
    for text, ids in zip(texts, found):
        wanted = plain.encode(text, add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(4, "little") for i in wanted), repr(text)
