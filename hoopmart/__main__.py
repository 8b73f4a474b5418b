from hoopmart.cli import main

main()
