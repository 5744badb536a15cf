"""Test doubles for user-supplied models."""

import zlib

import numpy as np


def tag_by_context(token_lists: list[list[str]]) -> list[list[str]]:
    """Tag each token as a verb after "we", a noun after "the", and a determiner otherwise."""
    tag_by_previous_word = {"we": "VBP", "the": "NN"}
    return [
        [tag_by_previous_word.get(word, "DT") for word in ["", *tokens][:-1]]
        for tokens in token_lists
    ]


class HashedWordsModel:
    """Fake encoder that returns each text's word counts in 32 hash buckets."""

    def encode(self, texts: list[str]) -> np.ndarray:
        buckets_per_text = (
            [zlib.crc32(word) % 32 for word in text.encode().split()] for text in texts
        )
        return np.array(
            [
                np.bincount(np.array(buckets, int), minlength=32)
                for buckets in buckets_per_text
            ]
        )


class FailOnEncodeModel:
    """Fake encoder that raises if called, to verify that a job encodes no text."""

    def encode(self, texts: list[str]) -> np.ndarray:
        raise AssertionError(f"asked to encode {texts}")
