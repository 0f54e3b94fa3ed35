"""Build password-encrypted workbooks for tests."""

import hashlib
import struct
import sys
from base64 import b64encode

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.formats.locked_workbook import (
    SEGMENT_BYTES,
    SIGNATURE,
    derive_password_key,
    derive_segment_iv,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FREE = 0xFFFFFFFF
_END_OF_CHAIN = 0xFFFFFFFE
_LINK_SECTOR = 0xFFFFFFFD
_MINI_STREAM_CUTOFF = 4096
_ENCRYPTION_SCHEMA = "struct<salt: binary, guard: binary, key: binary, parts: array<struct<vector: binary, plain: binary>>>"


def encrypt_workbooks(
    files_df: DataFrame,
    password: str,
    spin_count: int,
    algorithm: str = "SHA512",
    key_bytes: int = 32,
) -> DataFrame:
    """Encrypt each `payload` with a per-file key and salts."""

    @F.udf(_ENCRYPTION_SCHEMA, useArrow=True)
    def prepare_encryption(file_id: int, payload: bytes) -> tuple:
        seed = hashlib.sha512(str(file_id).encode()).digest()
        salt = seed[:16]
        key = seed[-key_bytes:]
        padded = _pad(bytes(payload), 16)
        offsets = enumerate(range(0, len(padded), SEGMENT_BYTES))
        parts = [
            (
                derive_segment_iv(algorithm, salt[::-1], n),
                padded[pos : pos + SEGMENT_BYTES],
            )
            for n, pos in offsets
        ]
        return (
            salt,
            derive_password_key(password, algorithm, salt, spin_count, key_bytes),
            key,
            parts,
        )

    @F.udf("binary", useArrow=True)
    def build_container(
        salt: bytes, encrypted_key: bytes, segments: list[bytes], length: int
    ) -> bytes:
        cipher_attrs = f'blockSize="16" keyBits="{8 * key_bytes}" cipherAlgorithm="AES" hashAlgorithm="{algorithm}"'
        info_xml = f"""<encryption xmlns="urn:encryption" xmlns:p="urn:password">
            <keyData {cipher_attrs} saltValue="{b64encode(salt[::-1]).decode()}"/><keyEncryptors><keyEncryptor>
            <p:encryptedKey {cipher_attrs} spinCount="{spin_count}" saltValue="{b64encode(salt).decode()}"
            encryptedKeyValue="{b64encode(encrypted_key).decode()}"/></keyEncryptor></keyEncryptors></encryption>"""
        return _build_compound_file(
            {
                "EncryptionInfo": struct.pack("<HHL", 4, 4, 0x40) + info_xml.encode(),
                "EncryptedPackage": struct.pack("<Q", length) + b"".join(segments),
            }
        )

    segments = F.transform(
        "lock.parts",
        lambda part: _encrypt(part["plain"], F.col("lock.key"), part["vector"]),
    )
    encrypted_key = _encrypt(F.col("lock.key"), F.col("lock.guard"), F.col("lock.salt"))
    prepared_df = files_df.withColumn("lock", prepare_encryption("file_id", "payload"))
    return prepared_df.withColumn(
        "payload",
        build_container("lock.salt", encrypted_key, segments, F.length("payload")),
    ).drop("lock")


def _encrypt(plaintext: Column, key: Column, iv: Column) -> Column:
    """Encrypt block-aligned data with AES-CBC, stripping the IV prefix and padding that Spark adds."""
    return F.substr(
        F.aes_encrypt(plaintext, key, F.lit("CBC"), F.lit("PKCS"), iv),
        F.lit(17),
        F.length(plaintext),
    )


def _pad(data: bytes, block_size: int, fill_byte: bytes = b"\0") -> bytes:
    return data + fill_byte * (-len(data) % block_size)


def _build_compound_file(streams: dict[str, bytes]) -> bytes:
    body = bytearray()
    fat = []
    mini_stream = bytearray()
    mini_fat = []

    def write_stream(
        data: bytes,
        buffer: bytearray = body,
        alloc_table: list[int] = fat,
        sector_size: int = 512,
    ) -> int:
        if not data:
            return _END_OF_CHAIN
        start = len(alloc_table)
        buffer += _pad(data, sector_size)
        alloc_table += [*range(start + 1, len(buffer) // sector_size), _END_OF_CHAIN]
        return start

    def pack_entry(
        name: str,
        object_type: int,
        right_sibling: int,
        child: int,
        start: int,
        length: int,
    ) -> bytes:
        fields = (
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            object_type,
            1,
            _FREE,
            right_sibling,
            child,
            start,
            length,
        )
        return struct.pack("<64sHBB3L36xLQ", *fields)

    def pack_sector_ids(sector_ids: list[int]) -> bytes:
        return _pad(struct.pack(f"<{len(sector_ids)}L", *sector_ids), 512, b"\xff")

    entries = b""
    for n, (name, data) in enumerate(streams.items(), start=1):
        start = (
            write_stream(data, mini_stream, mini_fat, 64)
            if len(data) < _MINI_STREAM_CUTOFF
            else write_stream(data)
        )
        entries += pack_entry(
            name, 2, n + 1 if n < len(streams) else _FREE, _FREE, start, len(data)
        )
    dir_start = write_stream(
        pack_entry(
            "Root Entry",
            5,
            _FREE,
            1,
            write_stream(bytes(mini_stream)),
            len(mini_stream),
        )
        + entries
    )
    mini_fat_start = write_stream(pack_sector_ids(mini_fat))
    difat = [len(fat) + n for n in range(len(fat) // 127 + 1)]
    header_fields = (
        len(difat),
        dir_start,
        0,
        _MINI_STREAM_CUTOFF,
        mini_fat_start,
        len(pack_sector_ids(mini_fat)) // 512,
        _END_OF_CHAIN,
        0,
    )
    header = (
        SIGNATURE
        + struct.pack("<16x5H10x8L", 0x3E, 3, 0xFFFE, 9, 6, *header_fields)
        + pack_sector_ids(difat)
    )
    return header[:512] + body + pack_sector_ids(fat + [_LINK_SECTOR] * len(difat))
