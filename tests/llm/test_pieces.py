"""The bounded memory of encoded pieces."""

from __future__ import annotations

import random

import numpy as np

from sceneflow.llm import pieces


def after_spaces(byte: np.ndarray, after: np.ndarray) -> np.ndarray:
    return np.append(True, byte[:-1] == 32)


def test_ids_stay_right_while_rare_pieces_are_forgotten():
    asked = []

    def encode(new: list[bytes]) -> list[list[int]]:
        asked.extend(new)
        return [list(piece) for piece in new]  # one id per byte, so texts give themselves

    known = pieces.PieceIds(encode, after_spaces, 40)
    draw = random.Random(3)
    for _ in range(60):
        rare = [f"r{draw.randrange(10**6)}" for _ in range(10)]
        texts = [" ".join([*rare, "often", "seen"]).encode() + b" ", b"", b"often seen "]
        assert [bytes(ids.tolist()) for ids in known.ids(texts)] == texts
        assert len(known) <= 40 + 12
    assert asked.count(b"often ") == 1  # met again and again, so never forgotten


def test_all_pieces_are_forgotten_when_most_are_met_again():
    known = pieces.PieceIds(lambda new: [list(piece) for piece in new], after_spaces, 10)
    text = " ".join(f"w{i}" for i in range(30)).encode()
    for _ in range(3):
        assert bytes(known.ids([text])[0].tolist()) == text
        assert known.counts([text]).tolist() == [len(text)]
