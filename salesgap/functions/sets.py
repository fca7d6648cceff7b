"""Set hashing, for comparing sets without collecting their members."""

SET_HASH_COLUMNS = ("set_hash_high", "set_hash_low")


def set_hash(member: str) -> dict[str, str]:
    """Return two named aggregates that form an order-independent 128-bit hash of a group's distinct members."""
    return {
        column: f"bit_xor(xxhash64('{column}', {member}))"
        for column in SET_HASH_COLUMNS
    }
