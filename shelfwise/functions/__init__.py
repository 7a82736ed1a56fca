"""Column-level helpers: pure expressions that stay inside whole-stage codegen."""
