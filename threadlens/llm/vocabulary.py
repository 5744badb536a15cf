"""Subword vocabularies loaded from pretrained tokenizer files."""

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial pieces and continuation pieces."""

    opening: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """Build a vocabulary from word pieces, where ``prefix`` marks a continuation piece."""
        pieces = set(pieces) - {""}
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - prefixed),
            frozenset(piece[len(prefix) :] for piece in prefixed),
        )

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Load a SentencePiece ``.model``, a WordPiece ``.json``, or a file of one piece per line.

        ``folder`` defaults to the environment variable ``TOKENIZER_DIR``; both are ignored if
        ``filename`` is an absolute path. The file is read only on the driver.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix == ".model":
            return cls._from_sentencepiece(path)
        content = path.read_text(encoding="utf-8")
        if path.suffix != ".json":
            return cls.of(content.split("\n"))
        model = json.loads(content)["model"]
        if not model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} does not mark the pieces that continue a word")
        return cls.of(model["vocab"], model["continuing_subword_prefix"])

    @classmethod
    def _from_sentencepiece(cls, path: Path) -> "Vocabulary":
        """Load the vocabulary of a SentencePiece model.

        Pieces that start with the word boundary marker are word-initial. Single characters are
        allowed in any position.
        """
        # Imported lazily because no other code needs this dependency.
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = {
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        marker = "\N{LOWER ONE EIGHTH BLOCK}"
        continuing = {piece for piece in pieces if marker not in piece}
        initial = {
            piece[1:] for piece in pieces - continuing if marker not in piece[1:]
        } - {""}
        characters = {piece for piece in initial | continuing if len(piece) == 1}
        return cls(frozenset(initial | characters), frozenset(continuing | characters))
