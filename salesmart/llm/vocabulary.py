"""Byte-level vocabularies from tokenizer files in JSON."""

from __future__ import annotations

import json


def byte_level_tokens(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of all tokens by the bytes they stand for, and those of added tokens by their text.

    The file writes visible Latin-1 characters as they are, and the other bytes as U+0100 onwards.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    code = {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}
    added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    vocabulary = content["model"]["vocab"]
    return {bytes(code[c] for c in token): i for token, i in vocabulary.items() if token not in added}, added
