"""Decrypt password-protected workbooks before loading."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.formats.locked_workbook import SIGNATURE, read_envelope
from daybook.functions import ColumnOrName
from daybook.operators.reshape import union_all
from daybook.operators.reuse import evaluate_once
from daybook.sources.containers import decode_payloads

_ENVELOPE_SCHEMA = "struct<password_key: binary, locked_key: binary, key_bytes: int, segments: array<binary>, length: int>"
_ZIP_SIGNATURE = b"PK\x03\x04"


def decrypt_workbooks(landed: DataFrame, password: str) -> DataFrame:
    """Decrypt protected workbooks in the landed files and add `protection`: null, `unlocked` or a failure reason.

    A workbook that fails to decrypt keeps its original payload, so its loader rejects it like any unreadable file.
    """
    is_encrypted = F.coalesce(F.startswith("payload", F.lit(SIGNATURE)), F.lit(False))
    # Key derivation is slow by design regardless of file size, so repartition the files across all cores.
    encrypted_df = landed.where(is_encrypted).repartition(
        landed.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    decoder = partial(read_envelope, password=password)
    envelopes = decode_payloads(
        encrypted_df.withColumn("as_sent", F.col("payload")),
        decoder,
        "envelope",
        _ENVELOPE_SCHEMA,
    )

    key = F.substr(
        _decrypt("envelope.locked_key", "envelope.password_key"),
        F.lit(1),
        "envelope.key_bytes",
    )
    segments = F.transform(
        "envelope.segments", lambda segment: _decrypt(segment, "key").cast("string")
    )
    decrypted_df = evaluate_once(
        evaluate_once(envelopes, key=key),
        content=F.array_join(segments, "").cast("binary"),
    )
    is_decrypted = F.startswith("content", F.lit(_ZIP_SIGNATURE))
    output_columns = {
        "payload": F.when(
            is_decrypted, F.substr("content", F.lit(1), "envelope.length")
        ).otherwise(F.col("as_sent")),
        "protection": F.coalesce(
            "reason", F.when(is_decrypted, "unlocked").otherwise("wrong_password")
        ),
    }
    return union_all(
        landed.where(~is_encrypted),
        decrypted_df.withColumns(output_columns).select(*landed.columns, "protection"),
    )


def _decrypt(iv_and_ciphertext: ColumnOrName, key: ColumnOrName) -> Column:
    """Decrypt unpadded AES-CBC data. Spark requires padding, so an encrypted padding block is appended first."""
    mode, padding = F.lit("CBC"), F.lit("PKCS")
    last_block = F.substr(iv_and_ciphertext, F.lit(-16))
    padding_block = F.substr(
        F.aes_encrypt(F.lit(b""), key, mode, padding, last_block), F.lit(-16)
    )
    return F.aes_decrypt(F.concat(iv_and_ciphertext, padding_block), key, mode, padding)
