"""Feature encodings and point prediction models. All are fitted with Spark jobs and applied with ``transform``."""
