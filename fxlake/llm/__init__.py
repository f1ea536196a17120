"""Text preprocessing for language models: filter, deduplicate, decontaminate, encode and shard.

Operators read only the columns they name, so extra columns never cause name collisions. They
return a result for every input row, even if ``doc_id`` is null or duplicated, and treat null text
as an empty string. An empty table gives an empty result. The rest of the library does not depend
on this package.
"""
