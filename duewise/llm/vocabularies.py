"""A common interface for `tokenizers` and `sentencepiece` files that also supports encoding mid-text fragments."""

import string

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


class JsonVocabulary:
    """Adapter for a `tokenizers` .json file. Its pattern splits on any whitespace, and no prefix space is added."""

    separators = string.whitespace

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def with_lead(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged."""
        return texts

    def encode_text(self, text: str) -> list[int]:
        """Encode a text or fragment as token ids without adding special tokens."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    encode_part = encode_text

    def hard_cases(self) -> str:
        """Return an edge-case text with each special token next to words, spaces and punctuation."""
        return "".join(f"a  {token} b{token}." for token in self.specials)


class PieceVocabulary:
    """Adapter for a `sentencepiece` .model file. Only spaces separate pieces, and the model may add a prefix space."""

    separators = " "
    specials = ()

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self._lead = " " * self._processor.normalize("a").startswith("▁")
        self._n_opening_ids = len(self.encode_text("\n"))

    def with_lead(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's prefix space, if any, to each non-empty text."""
        return pa.array(
            [text and self._lead + text for text in texts.to_pylist()], pa.string()
        )

    def encode_text(self, text: str) -> list[int]:
        """Encode a full text as token ids without adding special tokens."""
        return self._processor.encode(text)

    def encode_part(self, fragment: str) -> list[int]:
        """Encode a fragment, prepending a newline to absorb the model's prefix space and then dropping those ids."""
        return self.encode_text("\n" + fragment)[self._n_opening_ids :]

    def hard_cases(self) -> str:
        """Return a text containing every vocabulary piece, to detect pieces that cross a pre-token boundary."""
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return "\n".join(pieces).replace("▁", " ")


def load_vocabulary(definition: bytes) -> JsonVocabulary | PieceVocabulary:
    """Load a vocabulary from the contents of a tokenizer file, detecting its format."""
    return (
        JsonVocabulary(definition)
        if definition.lstrip().startswith(b"{")
        else PieceVocabulary(definition)
    )
