"""Jobs that turn crawled pages, documents and chats into language-model training data.

Each module holds one operator: a general function over DataFrames, and beside it
a job of ``(spark, folder)`` that applies it to the folder's whole table.
"""
