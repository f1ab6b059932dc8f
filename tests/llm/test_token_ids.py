"""Ids of whole texts against the plain tokenizer, and exact round trips of coded blocks."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tokenledger.llm import range_coding
from tokenledger.llm.token_ids import ID_TYPE, encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(FILE)



def plain(text: str) -> list[int]:
    return PLAIN.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'sé1.,!  \n\n\t\r\x1c\xa0　ß<|>日"), max_size=40))
def test_ids_equal_the_plain_tokenizer(text):
    assert np.frombuffer(encoder(FILE).encode([text])[0], ID_TYPE).tolist() == plain(text)


def test_texts_keep_their_places():
    texts = [None, "", "One two.\nThree four", "it's  <|endoftext|> here", "One two " * 9000 + "x"]
    got = [np.frombuffer(x, ID_TYPE).tolist() for x in encoder(FILE).encode(texts)]
    assert got == [plain(t or "") for t in texts]


@pytest.mark.parametrize("size", [0, 1, 1023, 1025, 300_001])
def test_coded_ids_come_back(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(ID_TYPE)
    segment = range_coding.encode_segment(ids)
    assert (range_coding.decode_segment(segment) == ids).all()


def test_reading_starts_at_any_checkpoint_and_finds_damage():
    ids = (np.arange(400_000) * 7 % 1000).astype(ID_TYPE)
    segment = range_coding.encode_segment(ids)
    coder = range_coding.Coder(
        segment["scale_bits"],
        np.frombuffer(segment["symbols"], ID_TYPE),
        np.frombuffer(segment["frequencies"], ID_TYPE),
    )
    block, stretch = segment["blocks"][0], range_coding.CHECKPOINT_STEPS * range_coding.LANES
    assert (coder.decode(block, 1, 2) == ids[stretch : 2 * stretch]).all()
    words = bytearray(block["words"])
    words[:] = bytes(len(words))
    with pytest.raises(ValueError):
        coder.decode(block | {"words": bytes(words)})
