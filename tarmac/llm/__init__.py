"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns); ``jobs`` applies them to a data folder.

    quality          rules that vote, weighed by expectation-maximisation
    near_duplicates  groups of documents with nearly the same words
    repeats          passages that occur more than once, to the byte
    decontaminate    benchmark passages inside documents
    secret_scan      credentials
    private_data     e-mail addresses, IP addresses, card and phone numbers
    toxicity         a factorization machine trained on labelled documents
    tokens           exact byte-pair token counts
    mixing           how much of each source a training mix takes
    tool_chats       chats with tool calls as canonical JSON
    clusters         clusters of embedding vectors, exact to the last digit
    filter_audit     what filters remove in every order they could have
    packing          training windows filled with tokenized documents
"""
