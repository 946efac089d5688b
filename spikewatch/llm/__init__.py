"""Prepare a text corpus for language-model training. The rest of the library doesn't depend on this.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an
operator's docstring says otherwise:

* null text is treated as an empty string, and texts are never truncated;
* an empty input produces an empty result;
* other columns pass through unchanged regardless of name, except that an output column overwrites
  an input column of the same name.
"""
