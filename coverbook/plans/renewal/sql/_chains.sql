${chains_of: policy_book, corrected_name}
