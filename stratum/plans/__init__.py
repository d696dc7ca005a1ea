"""The workflow's jobs: extract, convert, aggregate, publish, and their chaining."""
