from cardmart.cli import main

main()
