{{merged_raw}}
