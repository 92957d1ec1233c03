"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

WORD_BOUNDARY_MARKER = "▁"

# Piece type and model type enums from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. Each piece is a (text, score, type) tuple."""

    pieces: list[tuple[str, float, int]]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model that uses the boundary marker as a prefix."""
        fields = list(_fields(model_proto))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the start of a word are supported")
        entries = (dict(_fields(value)) for number, value in fields if number == _PIECE)
        return cls(
            pieces=[
                (e[_TEXT].decode(), e.get(_SCORE, 0.0), e.get(_KIND, NORMAL))
                for e in entries
            ],
            algorithm=trainer.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def splits_at_words(self) -> bool:
        """Return True if no piece spans a word boundary."""
        return not any(
            WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
            for text, _, _ in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return each token id's surface form as bytes, preserving word boundary markers."""
        special = {UNKNOWN: self.unknown_surface.encode(), CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special.get(kind, text.encode())
            )
            for text, _, kind in self.pieces
        ]

    def leading_markers(self) -> str:
        """Return a regex matching the leading boundary markers to strip from decoded text."""
        return rf"\A{WORD_BOUNDARY_MARKER}" + (
            "*" if self.squeeze_spaces else f"{{0,{self.dummy_prefix:d}}}"
        )

    def rebuild(self) -> Tokenizer:
        """Build a tokenizer with the same ids. Input must already start with the dummy prefix.

        The normalizer cannot add that space, as it would add one to user-defined pieces too.
        """
        # Normalized text contains no spaces, so a leading space prevents a piece from matching.
        vocab = [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]
        unk_id = [kind for _, _, kind in self.pieces].index(UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(vocab, unk_id))
        tokenizer.normalizer = self._normalizer()
        if self.splits_at_words():
            word_pattern = Regex(f"{WORD_BOUNDARY_MARKER}+[^{WORD_BOUNDARY_MARKER}]*")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(word_pattern, "isolated")
        tokenizer.add_tokens([AddedToken(text) for text in self._scores(USER_DEFINED)])
        tokenizer.decoder = self._decoder(vocab[unk_id])
        return tokenizer

    def _scores(self, kind: int) -> dict[str, float]:
        return {
            text: score for text, score, piece_kind in self.pieces if piece_kind == kind
        }

    def _unigram(self, vocab: list[str], unk_id: int) -> models.Model:
        # Score byte pieces below any six characters so they never match literal text like "<0x41>".
        fallback_score = 6 * (min(self._scores(NORMAL).values()) - 10)
        scores = [
            score if kind == NORMAL else fallback_score
            for _, score, kind in self.pieces
        ]
        return models.Unigram(list(zip(vocab, scores)), unk_id, self.byte_fallback)

    def _bpe(self, vocab: list[str], unk_id: int) -> models.Model:
        """Build a BPE model whose merges are each piece's valid two-way splits, ranked by score.

        On tied scores, as in runs of boundary markers, the leftmost pair merges first. Within a
        run, that is the pair with the longer left part.
        """
        scores = self._scores(NORMAL)
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)},
            merges,
            unk_token=vocab[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            trim_pattern = rf"[ {WORD_BOUNDARY_MARKER}]+\z" + (
                "" if self.dummy_prefix else r"|\A "
            )
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(trim_pattern), ""),
            ]
        return normalizers.Sequence(
            [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )

    def _decoder(self, unk_token: str) -> decoders.Decoder:
        steps = [decoders.Replace(f" {text}", "") for text in self._scores(CONTROL)]
        steps += [decoders.Replace(unk_token, self.unknown_surface)]
        steps += [decoders.ByteFallback(), decoders.Fuse()]
        steps += [decoders.Replace(Regex(self.leading_markers()), "")]
        return decoders.Sequence([*steps, decoders.Replace(WORD_BOUNDARY_MARKER, " ")])


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_bytes(size: int) -> bytes:
        nonlocal position
        if position + size > len(message):
            raise ValueError("the model file is cut short")
        position += size
        return message[position - size : position]

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    readers = {
        0: read_varint,
        1: lambda: struct.unpack("<d", read_bytes(8))[0],
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("not a SentencePiece model file")
        yield field_number, readers[wire_type]()
