"""Jobs and marts: each public function is a (spark, data_dir) -> DataFrame query
or a pure DataFrame transform it is built from."""
