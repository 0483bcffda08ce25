"""Text corpus preparation for language model training. Nothing else in the library depends on it.

Cleaning
    ``toxicity`` (with ``string_kernel``), ``secret_scan`` (with ``secret_tokens``,
    ``secret_examples`` and ``crf``), ``simhash`` and ``embedding_dedup``.
Nearest-neighbour search
    ``neighbours`` (with ``forest``).
Encoding
    ``tokenizing``, ``piece_encoding`` and ``chat``.
Output layout
    ``sharding``, ``packing`` and ``records``.
Shared utilities
    ``batches``, ``words`` and ``vectors``. ``queries`` applies each operator to a folder of tables.

Token ids are returned as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

from chartsift.functions.shipping import register_module_by_value

register_module_by_value(__name__)
