"""Feed-level plans: each public function takes (spark, root) and returns a lazy DataFrame."""
