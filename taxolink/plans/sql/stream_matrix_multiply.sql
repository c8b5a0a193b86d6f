{matrix_multiply}
