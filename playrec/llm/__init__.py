"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface:

* ``language_model``   -- hashed maximum-entropy language model, trained and scored on Spark
* ``html_text``        -- main text of web pages by tag-path ratios
* ``jaccard_join``     -- exact similarity join of documents on word shingles
* ``decontamination``  -- benchmark passages found through typed templates
* ``token_codec``      -- token ids in compressed, checksummed blocks
* ``warc``             -- metadata and plain-text records derived from web responses
* ``packing``          -- best-fit packing of documents into training sequences
* ``sharding``         -- even shards that keep linked documents together
* ``language_id``      -- language of every word and document by a linear-chain CRF
* ``quality_rules``    -- quality verdicts learned from rules that vote or abstain
* ``spelling_variants`` -- words one typing error apart, and the form each stands for
* ``phrases``          -- phrases whose words occur together far more than apart
* ``personal_data``    -- identifiers found by patterns, and by the contexts these occur in

``queries`` applies them to whole tables. Nothing else in the library imports this package.
"""
