"""Prepare a text corpus for training language models.

* Filtering: ``quality``, ``language_id``, ``filter_audit``.
* Privacy: ``pseudonyms``, ``secret_scan``.
* Deduplication: ``exact_dedup``, ``near_dedup``, ``repeated_spans``.
* Search: ``inner_products``.
* Training input: ``mixing``, ``packing``, ``chat_format``, ``fill_in_middle``.

``queries`` applies each of them to a directory of tables. Nothing else in Starcast depends on this
package.
"""
