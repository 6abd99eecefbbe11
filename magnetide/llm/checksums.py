"""Checksum validators that distinguish credentials and account numbers from random strings."""

import hashlib
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 generator coefficients (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether the six-character suffix is the base62 CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit, as used by payment cards."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def passes_base58check(key: str) -> bool:
    """Return whether the last four bytes match the payload's double SHA-256 prefix. The first byte must be nonzero."""
    number = _decode_base_n(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def passes_bech32(key: str) -> bool:
    """Return whether the data part, after the last ``1``, ends in a valid Bech32 checksum for the key."""
    prefix, _, data = key.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** position
        for position, digit in enumerate(reversed(text))
    )
