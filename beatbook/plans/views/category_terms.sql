SELECT code, term FROM code_book WHERE feature = 'category'
