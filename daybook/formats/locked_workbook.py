"""Parser for password-protected workbooks: agile encryption (MS-OFFCRYPTO) in a compound file (MS-CFB).

This module does not decrypt anything. It only extracts the inputs that Spark's AES functions need.
"""

import hashlib
import struct
from base64 import b64decode
from xml.etree import ElementTree

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
SEGMENT_BYTES = 4096
# Block key from the specification, hashed with the password digest to derive the key that encrypts the content key.
CONTENT_BLOCK_KEY = bytes.fromhex("146e0be7abacd0d6")

_AES_BLOCK_BYTES = 16
_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_MAX_SPIN_COUNT = 10_000_000


def read_envelope(
    payload: bytes, password: str
) -> tuple[bytes, bytes, int, list[bytes], int] | None:
    """Return (password key, encrypted content key, content key length, encrypted segments, workbook length).

    Each encrypted value is prefixed with its initialisation vector. Return None for malformed or unsupported input.
    """
    try:
        streams = _read_streams(payload)
        encryption_info = ElementTree.fromstring(streams["EncryptionInfo"][8:])
        [key_data] = (
            element.attrib
            for element in encryption_info.iterfind(
                "{*}keyData[@cipherAlgorithm='AES']"
            )
        )
        [key_encryptor] = (
            element.attrib
            for element in encryption_info.iterfind(".//{*}encryptedKey[@spinCount]")
        )
        salt = b64decode(key_encryptor["saltValue"])
        key_bytes = int(key_data["keyBits"]) // 8
        encrypted_key = salt[:_AES_BLOCK_BYTES] + b64decode(
            key_encryptor["encryptedKeyValue"]
        )
        [length], ciphertext = (
            struct.unpack_from("<Q", streams["EncryptedPackage"]),
            streams["EncryptedPackage"][8:],
        )
        ciphertext = ciphertext[
            : len(ciphertext) // _AES_BLOCK_BYTES * _AES_BLOCK_BYTES
        ]
        segments = [
            derive_segment_iv(
                key_data["hashAlgorithm"], b64decode(key_data["saltValue"]), i
            )
            + ciphertext[offset : offset + SEGMENT_BYTES]
            for i, offset in enumerate(range(0, len(ciphertext), SEGMENT_BYTES))
        ]
        password_key = derive_password_key(
            password,
            key_encryptor["hashAlgorithm"],
            salt,
            int(key_encryptor["spinCount"]),
            int(key_encryptor["keyBits"]) // 8,
        )
    except (ElementTree.ParseError, LookupError, TypeError, ValueError, struct.error):
        return None
    # Spark's AES functions fail the job on any other lengths.
    has_valid_key_lengths = {len(password_key), key_bytes} <= {16, 24, 32} and len(
        encrypted_key
    ) == (32 if key_bytes == 16 else 48)
    return (
        (password_key, encrypted_key, key_bytes, segments, length)
        if has_valid_key_lengths and length <= len(ciphertext)
        else None
    )


def derive_password_key(
    password: str, algorithm: str, salt: bytes, spin_count: int, key_bytes: int
) -> bytes:
    if spin_count > _MAX_SPIN_COUNT:
        raise ValueError("spin count beyond the specification")
    digest = hashlib.new(algorithm, salt + password.encode("utf-16-le")).digest()
    for iteration in range(spin_count):
        digest = hashlib.new(
            algorithm, iteration.to_bytes(4, "little") + digest
        ).digest()
    return (
        hashlib.new(algorithm, digest + CONTENT_BLOCK_KEY)
        .digest()
        .ljust(32, b"\x36")[:key_bytes]
    )


def derive_segment_iv(algorithm: str, salt: bytes, segment_index: int) -> bytes:
    return hashlib.new(algorithm, salt + segment_index.to_bytes(4, "little")).digest()[
        :_AES_BLOCK_BYTES
    ]


def _read_streams(payload: bytes) -> dict[str, bytes]:
    """Return the streams of a compound file by name. Each stream is stored as a linked list of sectors."""
    sector_size = {9: 512, 12: 4096}[payload[30]]
    directory_start, _, mini_stream_cutoff, mini_fat_start, _, difat_sector, _ = (
        struct.unpack_from("<7L", payload, 48)
    )
    sectors = _split_bytes(payload[sector_size:], sector_size)
    difat = _unpack_uint32s(payload[76:512])
    while difat_sector <= _MAX_REGULAR_SECTOR and len(difat) < len(sectors):
        *difat_entries, difat_sector = _unpack_uint32s(sectors[difat_sector])
        difat += difat_entries
    fat = _unpack_uint32s(
        b"".join(
            sectors[sector_id]
            for sector_id in difat
            if sector_id <= _MAX_REGULAR_SECTOR
        )
    )
    (*_, mini_stream_start, _), *entries = struct.iter_unpack(
        "<64sHB49xLL4x", _read_sector_chain(sectors, fat, directory_start)
    )
    mini_store = _split_bytes(
        _read_sector_chain(sectors, fat, mini_stream_start), 64
    ), _unpack_uint32s(_read_sector_chain(sectors, fat, mini_fat_start))
    streams = {}
    for name, name_length, object_type, start_sector, length in entries:
        if object_type == 2:
            store = mini_store if length < mini_stream_cutoff else (sectors, fat)
            streams[name[: name_length - 2].decode("utf-16-le")] = _read_sector_chain(
                *store, start_sector
            )[:length]
    return streams


def _read_sector_chain(sectors: list[bytes], fat: list[int], sector_id: int) -> bytes:
    parts = []
    while sector_id <= _MAX_REGULAR_SECTOR:
        if len(parts) == len(sectors):
            raise ValueError("sectors linked in a circle")
        parts.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(parts)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def _unpack_uint32s(data: bytes) -> list[int]:
    return [value for (value,) in struct.iter_unpack("<L", data)]
